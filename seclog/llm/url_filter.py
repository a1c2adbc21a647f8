"""URL filtering with many wildcard rules at once.

Rules are globs over the canonical url, its host (lower case) followed by its
path: ``?`` stands for one character and ``*`` for any run of characters, both
without ``/``; ``**`` stands for any run at all; a backslash takes the next
character literally.

All globs are packed side by side into one bit mask of as many 64-bit words as
they need, one bit per glob position.  Reading one character advances every
glob of every url in a batch with a shift and two masks (Shift-And), so the
cost per url does not depend on how many rules there are beyond the words.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seclog.llm.words import lower_ascii

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for urls that match one of the globs.

    Of several fitting rules the longest name wins; a general rule only
    decides where no other fits.
    """

    name: str
    verdict: str
    globs: tuple[str, ...]
    general: bool = False


def site_rule(host: str, path: str, verdict: str) -> UrlRule:
    """A host with all its subdomains, and the start of the path."""
    name = host + path
    literal = "".join("\\" + c if c in "*?\\" else c for c in name)
    return UrlRule(name, verdict, (f"{literal}**", f"*.{literal}**"))


def general_rule(glob: str, verdict: str) -> UrlRule:
    """A glob that decides urls which no site rule covers."""
    return UrlRule(glob, verdict, (glob,), general=True)


def _symbols(glob: str) -> tuple[list[str | None], dict[int, bool]]:
    """The characters to match in order (None: any but ``/``) and, by
    position, the runs allowed there (True: they may hold ``/``)."""
    chars: list[str | None] = []
    runs: dict[int, bool] = {}
    i = 0
    while i < len(glob):
        c = glob[i]
        if c == "*":
            deep = glob[i : i + 2] == "**"
            runs[len(chars)] = runs.get(len(chars), False) or deep
            i += 1 + deep
            continue
        if c == "\\" and i + 1 < len(glob):
            i += 1
            chars.append(glob[i])
        else:
            chars.append(None if c == "?" else c)
        i += 1
    return chars, runs


class WildcardAutomaton:
    """Runs all globs over a batch of urls and names the winning rule."""

    def __init__(self, rules: Sequence[UrlRule]):
        # Among names of one length a block wins, then the earlier name.
        self.rules = sorted(rules, key=lambda r: (r.general, -len(r.name), r.verdict != BLOCK, r.name))
        globs = [(k, *_symbols(g)) for k, r in enumerate(self.rules) for g in r.globs]
        alphabet = sorted({c for _, chars, _ in globs for c in chars if c} | {"/"})
        self.alphabet = np.array([ord(c) for c in alphabet], dtype=np.uint32)
        other = len(alphabet)  # every character that no glob names
        slash = alphabet.index("/")
        n_words = max(1, -(-sum(len(chars) + 1 for _, chars, _ in globs) // 64))
        enter = np.zeros((other + 1, n_words), dtype=np.uint64)
        stay = np.zeros_like(enter)
        self.start = np.zeros(n_words, dtype=np.uint64)
        self.accept: list[tuple[int, int, np.uint64]] = []
        at = 0
        for k, chars, runs in globs:
            self.start[at // 64] |= np.uint64(1 << at % 64)
            for j in range(len(chars) + 1):
                word, bit = (at + j) // 64, np.uint64(1 << (at + j) % 64)
                if j:
                    c = chars[j - 1]
                    fits = [x for x in range(other + 1) if x != slash] if c is None else [alphabet.index(c)]
                    enter[fits, word] |= bit
                if j in runs:
                    stay[[x for x in range(other + 1) if runs[j] or x != slash], word] |= bit
            at += len(chars)
            self.accept.append((k, at // 64, np.uint64(1 << at % 64)))
            at += 1
        self.enter, self.stay = enter, stay

    def match(self, urls: Sequence[str]) -> np.ndarray:
        """Index of the winning rule for each url, or -1."""
        lengths = np.array([len(u) for u in urls], dtype=np.int64)
        order = np.argsort(-lengths, kind="stable")
        points = np.frombuffer("".join(urls).encode("utf-32-le"), dtype=np.uint32)
        found = np.minimum(np.searchsorted(self.alphabet, points), len(self.alphabet) - 1)
        classes = np.where(self.alphabet[found] == points, found, len(self.alphabet))
        first = (np.cumsum(lengths) - lengths)[order]
        state = np.tile(self.start, (len(urls), 1))
        # Longest urls first: those still being read are always a leading slice.
        live = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        for at, n in enumerate(live):
            c = classes[first[:n] + at]
            now = state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (moved & self.enter[c]) | (now & self.stay[c])
        best = np.full(len(urls), len(self.rules))
        for k, word, bit in self.accept:
            hit = (state[:, word] & bit) != 0
            best[hit] = np.minimum(best[hit], k)
        out = np.empty(len(urls), dtype=np.int64)
        out[order] = np.where(best == len(self.rules), -1, best)
        return out


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host: between the first ``://`` and the next ``/``, ``?``, ``#`` or the
    end, A-Z lower-cased.  Path: from there to ``?``, ``#`` or the end.  Both
    are empty for a null url or one without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url)))
    host, path = (F.coalesce(F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", k), F.lit("")) for k in (1, 2))
    return lower_ascii(host), path


@lru_cache(maxsize=4)
def _automaton(rules: tuple[UrlRule, ...]) -> WildcardAutomaton:
    return WildcardAutomaton(rules)


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per input row: id, host, path, rule (the winning rule's name)
    and verdict.

    Without a fitting rule a url is allowed, unless it has no host: a null or
    malformed url names no site and is blocked.  Repeated rows are judged
    alike; an empty table gives no rows.
    """
    rules = tuple(rules)

    @F.arrow_udf("struct<rule string, verdict string>")
    def winner(urls: pa.Array) -> pa.Array:
        automaton = _automaton(rules)
        won = automaton.match(urls.to_pylist())
        names = np.array([*(r.name for r in automaton.rules), None], dtype=object)
        verdicts = np.array([*(r.verdict for r in automaton.rules), None], dtype=object)
        return pa.StructArray.from_arrays(
            [pa.array(names[won], type=pa.string()), pa.array(verdicts[won], type=pa.string())], ["rule", "verdict"]
        )

    host, path = host_and_path(F.col(url_col))
    judged = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    judged = judged.withColumn("won", winner(F.concat("host", "path")))
    default = F.when(F.col("host") == "", BLOCK).otherwise(ALLOW)
    return judged.select(
        id_col, "host", "path", F.col("won.rule").alias("rule"), F.coalesce("won.verdict", default).alias("verdict")
    )
