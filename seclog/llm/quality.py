"""Line-first cleaning of documents.

Lines of symbols or shouting, lists of links, menus and boilerplate go; the
rest stay in place.  A document that loses too much of its text this way was
mostly such lines and is rejected, as is one that is too short or repeats
itself too much.

Boilerplate in any language is learned from the documents themselves: it is
what many different pages begin or end with.
"""

import re
from collections import Counter
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seclog.llm.batches import hand_over_few_texts
from seclog.llm.words import BLANKS, lower_ascii, words

WINDOW = 5
SYMBOLS = "#*$%&|<>"
# Phrases of page furniture, licence notices and error pages.
BOILERPLATE = (
    "accept cookies",
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "javascript is disabled",
    "lorem ipsum",
    "page not found",
    "privacy policy",
    "sign up for our newsletter",
    "skip to content",
    "terms of service",
    "terms of use",
)
_BOILERPLATE = re.compile("|".join(BOILERPLATE), re.IGNORECASE)
_LINK_MARK = re.compile(r"(?:^|\s)[|»›>•·/]+(?=\s|$)")
_STOP = re.compile(r"[.!?:;…。！？]")
# Words only, without a mark at the end.
_ENTRY = re.compile(r"\s*[^\W\d_](?:[\w\s&+/(),.'’-]*[\w)+'’])?\s*")
_NUMBER = re.compile("[0-9]+")
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_NOISY_WORD = re.compile(r"[^\w\s]{3}|!!")


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; shares are of a line's words or a document's text."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_noisy_words: float = 0.3
    max_capitals: float = 0.8
    max_stutter: float = 0.3
    max_link_marks: float = 0.2
    entry_words: int = 4
    entry_chars: int = 30
    menu_entries: int = 3
    unpunctuated_words: int = 60
    boilerplate_words: int = 25
    boilerplate_chars: int = 200
    edge_lines: int = 3
    min_pages: int = 20
    min_page_share: float = 1e-4
    max_loss: float = 0.5


def edge_boilerplate(docs: DataFrame, rules: LineRules = LineRules()) -> frozenset[str]:
    """Short lines that many different pages begin or end with.

    Lines are compared with A-Z lower-cased, outer blanks stripped and numbers
    as 0.  Pages with the same longest line count once, so copies of one page
    do not make its lines boilerplate.  A line must be on ``min_page_share`` of
    all documents, which bounds the result: 60,000 lines with the default rules.
    """
    lines = F.filter(
        F.transform(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS))), lambda line: line != ""
    )
    edges = F.concat(F.slice("lines", 1, rules.edge_lines), F.slice(F.reverse("lines"), 1, rules.edge_lines))
    page = F.array_max(F.transform("lines", lambda line: F.struct(F.length(line), F.xxhash64(line))))
    min_pages = max(rules.min_pages, rules.min_page_share * docs.count())
    found = (
        docs.select(lines.alias("lines"))
        .select(F.explode(edges).alias("line"), page.alias("page"))
        .where(F.length("line") <= rules.boilerplate_chars)
        .select(F.regexp_replace(lower_ascii(F.col("line")), "[0-9]+", "0").alias("line"), "page")
        .distinct()
        .groupBy("line")
        .count()
        .where(F.col("count") >= min_pages)
    )
    return frozenset(r.line for r in found.select("line").collect())


def drop_boilerplate(lines: list[str], rules: LineRules, boilerplate: frozenset[str]) -> list[str]:
    """The lines without those of ``edge_boilerplate`` among the first and last."""
    filled = [i for i, line in enumerate(lines) if line.strip(BLANKS)] if boilerplate else []
    dropped = {
        i
        for i in {*filled[: rules.edge_lines], *filled[-rules.edge_lines :]}
        if _NUMBER.sub("0", lines[i].strip(BLANKS).translate(_LOWER)) in boilerplate
    }
    return [line for i, line in enumerate(lines) if i not in dropped] if dropped else lines


def keep_line(line: str, rules: LineRules) -> bool:
    """Whether a line reads as running text.  Blank lines are kept."""
    parts = line.split()
    if not parts:
        return True
    n = len(parts)
    # Punctuation: symbols strung on words, or a long line without one stop.
    if len(_NOISY_WORD.findall(line)) > rules.max_noisy_words * n:
        return False
    if n >= rules.unpunctuated_words and not _STOP.search(line):
        return False
    if n >= 3 and sum(map(str.isupper, parts)) > rules.max_capitals * n:
        return False
    if n >= 5 and sum(a == b for a, b in zip(parts, parts[1:])) > rules.max_stutter * n:
        return False
    # Navigation: entries set apart by bars, arrows or bullets.
    if len(_LINK_MARK.findall(line)) > rules.max_link_marks * n:
        return False
    return not (n <= rules.boilerplate_words and _BOILERPLATE.search(line))


def is_entry(line: str, rules: LineRules) -> bool:
    """Whether a line could be a menu's entry or a heading.  Scripts without
    blanks write whole sentences as one word, so characters count too."""
    line = line.strip()
    return len(line) <= rules.entry_chars and len(line.split()) <= rules.entry_words and bool(_ENTRY.fullmatch(line))


def is_menu(entries: list[str], text_before: str, text_after: bool) -> bool:
    """Whether entries in a row, one a line, are a menu and not part of an article.

    Menus stand before or after all running text and have entries of one word.
    A list has text on both sides or is announced by a colon; a table has two
    words or more in every line.
    """
    if text_before and (text_after or text_before.rstrip().endswith((":", "："))):
        return False
    return any(len(entry.split()) == 1 for entry in entries)


def keep_lines(lines: list[str], rules: LineRules) -> list[str]:
    """The lines that read as running text, without menus of one entry a line.

    Blank and failing lines do not end a run of entries.  Too few entries for a
    menu are headings and stay.
    """
    keep = [keep_line(line, rules) for line in lines]
    runs, run, before = [], [], ""
    for i, line in enumerate(lines):
        if is_entry(line, rules):
            run.append(i)
        elif keep[i] and line.strip():
            runs.append((run, before))
            run, before = [], line
    for entries, text_before in [*runs, (run, before)]:
        text_after = entries is not run
        if len(entries) >= rules.menu_entries and is_menu([lines[i] for i in entries], text_before, text_after):
            for i in entries:
                keep[i] = False
    return [line for line, kept in zip(lines, keep) if kept]


def repeated_words(found: list[bytes]) -> int:
    """Words inside a window of five that occurs twice or more in the text."""
    windows = list(zip(*(found[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = end = 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered += at + WINDOW - max(at, end)
            end = at + WINDOW
    return covered


def judge_text(text: str | None, rules: LineRules, boilerplate: frozenset[str] = frozenset()) -> dict:
    """Measures of the whole text, the cleaned text and the verdict.

    Good pages carry learned boilerplate too, so it goes first and does not
    count as lost text; a page with nothing else is rejected.
    """
    text = text or ""
    found = words(text)
    n_words = len(found)
    lines = text.split("\n")
    filled = [line for line in lines if line.strip(BLANKS)]
    repeats = repeated_words(found)
    base_failed = n_words < rules.min_words or 100 * repeats > rules.max_repeat_percent * n_words
    own = drop_boilerplate(lines, rules, boilerplate)
    kept = keep_lines(own, rules)
    left = sum(map(len, kept))
    whole = sum(map(len, own))
    return {
        "n_words": n_words,
        "word_chars": len(text) - sum(map(text.count, BLANKS)),
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": len(filled) - len(set(filled)),
        "n_repeat_words": repeats,
        "base_failed": base_failed,
        "lost_share": 1 - left / whole if whole else 0.0,
        "kept": not base_failed and whole - left <= rules.max_loss * whole and left > 0,
        "clean_text": "\n".join(kept),
    }


_REPORT = pa.struct(
    [(c, pa.int64()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [("base_failed", pa.bool_()), ("lost_share", pa.float64()), ("kept", pa.bool_()), ("clean_text", pa.string())]
)


def line_report(text: Column, rules: LineRules = LineRules(), boilerplate: frozenset[str] = frozenset()) -> Column:
    """A struct with the fields of ``judge_text`` for each text."""

    @F.arrow_udf(
        "struct<n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,"
        " base_failed boolean, lost_share double, kept boolean, clean_text string>"
    )
    def report(texts: pa.Array) -> pa.Array:
        return pa.array([judge_text(t.as_py(), rules, boilerplate) for t in texts], type=_REPORT)

    # Else Spark would judge every text twice, once to filter by the verdict.
    return report.asNondeterministic()(text)


def judge_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """One row per input row: doc_id, the measures, lost_share, kept and the
    text without its failing lines.

    A null or empty text has no words and is rejected.  Repeated rows are
    judged alike; an empty table gives no rows.
    """
    hand_over_few_texts(docs.sparkSession)
    report = line_report(F.col("text"), rules, edge_boilerplate(docs, rules))
    return docs.select("doc_id", report.alias("r")).select("doc_id", "r.*")


def clean_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The kept documents in the input's own columns, with ``text`` cleaned
    and ``n_chars``, if there, counted anew."""
    hand_over_few_texts(docs.sparkSession)
    columns = docs.columns
    row = F.struct(*[F.col(c) for c in columns])
    report = line_report(F.col("text"), rules, edge_boilerplate(docs, rules))
    judged = docs.select(row.alias("row"), report.alias("r")).where("r.kept")
    changed = {"text": F.col("r.clean_text"), "n_chars": F.length("r.clean_text").cast("bigint")}
    return judged.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in columns])
