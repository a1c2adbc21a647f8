"""Parsers that turn tables of raw log lines into typed event tables.

All parsing is narrow (no shuffle) and runs as Spark SQL expressions inside
whole-stage code generation.  Each line pattern is evaluated once per line
(see ``seclog.functions.patterns``), and the message patterns only run on
lines holding their literal prefix.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seclog import schemas as S
from seclog.functions import patterns as P
from seclog.functions.text import drop_replacement_chars, evaluate_once, nonempty, trim_ws
from seclog.functions.timeparse import syslog_time, web_time

DEFAULT_YEAR = 2026


def _keep(df: DataFrame, keep: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in keep]


# Parsing runs as a few stacked projections.  Catalyst does not merge a
# projection into the next when that would repeat an expensive expression
# such as a regex, so each pattern runs once per line and the generated code
# stays small enough to compile.

# ---------------------------------------------------------------------------
# Web access lines
# ---------------------------------------------------------------------------


def _web_packed(df: DataFrame, keep: Sequence[str], line: str = "_line") -> DataFrame:
    """Cut the parts out of a rewritten line; ``line`` matches WEB_LINE."""
    packed = df.select(*_keep(df, keep), F.regexp_replace(line, P.WEB_LINE_WHOLE, P.WEB_LINE_PACKED).alias("_p"))
    split = packed.select(
        *_keep(packed, keep),
        F.substring_index("_p", "]", 1).alias("timestamp"),
        F.split(F.substr(F.col("_p"), F.length(F.substring_index("_p", "]", 1)) + 2), " ").alias("_rest"),
    )
    return split.select(
        *_keep(split, keep),
        F.get("_rest", 0).alias("ip"),
        "timestamp",
        F.get("_rest", 1).alias("method"),
        F.get("_rest", 2).alias("url"),
        F.get("_rest", 3).alias("status"),
        F.get("_rest", 4).alias("bytes"),
    )


def parse_web(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Extract ip, time text, method, url, status and bytes from access lines.

    ``lines`` has a ``line`` column of raw text; each line is trimmed first.
    Lines that do not match the access-log shape are dropped.  Fields are
    returned as the matched text; ``keep`` names input columns to carry along.
    """
    line = trim_ws("line")
    checked = evaluate_once(lines, keep, {"_line": line, "_ok": line.rlike(P.WEB_LINE)})
    return _web_packed(checked.where("_ok"), keep)


def _web_typed_cols(to_utc: bool) -> list[Column]:
    b = F.col("bytes")
    return [
        F.col("ip"),
        web_time(F.col("timestamp"), to_utc=to_utc).alias("timestamp"),
        F.col("method"),
        F.col("url"),
        F.col("status").try_cast("int").alias("status"),
        F.when(b == "-", F.lit(0).cast("bigint")).otherwise(b.try_cast("bigint")).alias("bytes"),
    ]


def clean_web(parsed: DataFrame, to_utc: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Type parsed web fields; no row is dropped.

    The time keeps its wall clock with the offset ignored, or with ``to_utc``
    becomes the UTC instant; a time in another form, or naming no real date,
    is NULL.  ``-`` bytes become 0.
    """
    return parsed.select(*_keep(parsed, keep), *_web_typed_cols(to_utc))


def web_events(lines: DataFrame, to_utc: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Raw access lines straight to typed web events (parse_web + clean_web)."""
    return clean_web(parse_web(lines, keep), to_utc=to_utc, keep=keep)


# ---------------------------------------------------------------------------
# SSH server lines
# ---------------------------------------------------------------------------


def _syslog_packed(df: DataFrame, keep: Sequence[str], year: int, line: str = "_line") -> DataFrame:
    """Time and message of lines whose ``line`` matches SYSLOG_SSHD."""
    packed = df.select(*_keep(df, keep), F.regexp_replace(line, P.SYSLOG_SSHD, P.SYSLOG_SSHD_PACKED).alias("_p"))
    parts = packed.select(
        *_keep(packed, keep),
        F.substring("_p", 1, 3).alias("_month"),
        F.substring("_p", 4, 8).alias("_hms"),
        F.substr(F.col("_p"), F.lit(12)).alias("_rest"),
    )
    day = parts.select(*_keep(parts, keep), "_month", "_hms", "_rest", F.substring_index("_rest", " ", 1).alias("_day"))
    return day.select(
        *_keep(day, keep),
        syslog_time(year, F.col("_month"), F.col("_day"), F.col("_hms")).alias("timestamp"),
        F.substr(F.col("_rest"), F.length("_day") + 2).alias("message"),
    )


def parse_syslog_header(lines: DataFrame, year: int = DEFAULT_YEAR, keep: Sequence[str] = ()) -> DataFrame:
    """Keep sshd lines with a classic ``Mon d HH:MM:SS host sshd[pid]:`` header.

    Returns the event time built from the header and ``year`` (NULL when it
    is no real date and time) and the message after the header.
    """
    line = trim_ws("line")
    checked = evaluate_once(lines, keep, {"_line": line, "_ok": line.rlike(P.SYSLOG_SSHD)})
    return _syslog_packed(checked.where("_ok"), keep, year)


def _match(msg: Column, hint: str, pattern: str) -> Column:
    """Whole text of the first match ('' or NULL when none); the regex only
    runs on rows holding the pattern's literal prefix."""
    return F.when(msg.contains(hint), F.regexp_extract(msg, pattern, 0))


def _matches(df: DataFrame, keep: Sequence[str], named: dict[str, Column]) -> DataFrame:
    """Evaluate each match once, then turn '' (no match) into NULL."""
    once = evaluate_once(df, keep, named)
    return once.select(*_keep(once, keep), *[nonempty(F.col(n)).alias(n) for n in named])


def _token(match: Column, from_end: int) -> Column:
    """Space-separated token of a match, counted from its end (-1 is last)."""
    return F.try_element_at(F.split(match, " "), F.lit(from_end))


def _classify(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Action, user and address of the sshd ``message``; action NULL if none applies.

    The four patterns are independent tests; a session close outranks a
    session open, which outranks an accepted and then a failed password.
    The address comes from an accepted password if present, else a failure.
    """
    msg = F.col("message")
    matched = _matches(
        df,
        [*keep, "timestamp", "message"],
        {
            "_failed": _match(msg, P.FAILED_HINT, P.FAILED),
            "_accepted": _match(msg, P.ACCEPTED_HINT, P.ACCEPTED),
            "_opened": _match(msg, P.SESSION_OPENED_HINT, P.SESSION_OPENED),
            "_closed": _match(msg, P.SESSION_CLOSED_HINT, P.SESSION_CLOSED),
        },
    )
    failed, accepted, opened, closed = (F.col(c) for c in ("_failed", "_accepted", "_opened", "_closed"))
    action = (
        F.when(closed.isNotNull(), F.lit(S.SESSION_CLOSED))
        .when(opened.isNotNull(), F.lit(S.SESSION_OPENED))
        .when(accepted.isNotNull(), F.lit(S.SUCCESSFUL_LOGIN))
        .when(failed.isNotNull(), F.lit(S.FAILED_LOGIN))
    )
    user = F.coalesce(_token(closed, -1), _token(opened, -1), _token(accepted, -5), _token(failed, -5))
    source_ip = F.coalesce(_token(accepted, -3), _token(failed, -3))
    return matched.select(
        *_keep(matched, keep),
        "timestamp",
        source_ip.alias("source_ip"),
        action.alias("action"),
        user.alias("target_user"),
        "message",
    )


def parse_auth(headers: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Classify sshd messages (output of ``parse_syslog_header``).

    Keeps failed and accepted passwords and session opens and closes, with
    the user and address they name; every other message is dropped.  A
    missing address stays NULL here.
    """
    return _classify(headers, keep).where(F.col("action").isNotNull())


def clean_auth(parsed: DataFrame) -> DataFrame:
    """Fill defaults: a NULL address becomes 127.0.0.1, a NULL user ``Unknown``.

    Only true NULLs are filled; users written ``null`` or ``NA`` stay as text.
    """
    return parsed.withColumns(
        {
            "source_ip": F.coalesce(F.col("source_ip"), F.lit(S.LOCAL_ADDRESS)),
            "target_user": F.coalesce(F.col("target_user"), F.lit(S.UNKNOWN_USER)),
        }
    )


def auth_events(lines: DataFrame, year: int = DEFAULT_YEAR, keep: Sequence[str] = ()) -> DataFrame:
    """Raw SSH lines straight to cleaned auth events, in one narrow pass."""
    return clean_auth(parse_auth(parse_syslog_header(lines, year, keep), keep))


def validate_required(events: DataFrame) -> DataFrame:
    """Flag rows the stored auth table must reject: a NULL time, address or action."""
    rejected = F.col("timestamp").isNull() | F.col("source_ip").isNull() | F.col("action").isNull()
    return events.withColumn("rejected", rejected)


def split_valid(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) auth events; together they hold every input row once."""
    flagged = validate_required(events)
    return (
        flagged.where(~F.col("rejected")).drop("rejected"),
        flagged.where(F.col("rejected")).drop("rejected"),
    )


# ---------------------------------------------------------------------------
# Lines that parsing drops, with the reason
# ---------------------------------------------------------------------------

NO_MATCH = "no_match"
NO_ACTION = "no_action"
BAD_TIME = "bad_time"


def web_line_outcomes(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every web line with its typed fields and a ``reason`` it is not stored.

    ``reason`` is ``no_match`` for a line of another shape, ``bad_time`` for a
    line whose time is not valid, and NULL for a line that can be stored.
    Non-matching lines keep NULL fields.
    """
    line = trim_ws("line")
    flagged = evaluate_once(lines, keep, {"_line": line, "_ok": line.rlike(P.WEB_LINE)})
    inner = [*keep, "_ok"]
    parsed = _web_packed(
        flagged.select(*_keep(flagged, keep), "_ok", F.when(F.col("_ok"), F.col("_line")).alias("_line")), inner
    )
    typed = parsed.select(*_keep(parsed, inner), *_web_typed_cols(False))
    reason = F.when(~F.col("_ok"), F.lit(NO_MATCH)).when(F.col("timestamp").isNull(), F.lit(BAD_TIME))
    return typed.select(*_keep(typed, keep), *S.WEB_COLUMNS, reason.alias("reason"))


def auth_line_outcomes(lines: DataFrame, year: int = DEFAULT_YEAR, keep: Sequence[str] = ()) -> DataFrame:
    """Every SSH line with its cleaned auth fields and a ``reason`` it is not stored.

    ``no_match`` when the sshd header does not match, ``no_action`` when the
    message is of no kind the parser keeps, ``bad_time`` when the header
    names no real time; NULL for a line that can be stored.
    """
    line = trim_ws("line")
    flagged = evaluate_once(lines, keep, {"_line": line, "_ok": line.rlike(P.SYSLOG_SSHD)})
    inner = [*keep, "_ok"]
    headers = _syslog_packed(
        flagged.select(*_keep(flagged, keep), "_ok", F.when(F.col("_ok"), F.col("_line")).alias("_line")),
        inner,
        year,
    )
    events = clean_auth(_classify(headers, inner))
    ok = F.col("_ok")
    reason = (
        F.when(~ok, F.lit(NO_MATCH))
        .when(F.col("action").isNull(), F.lit(NO_ACTION))
        .when(F.col("timestamp").isNull(), F.lit(BAD_TIME))
    )
    return events.select(
        *_keep(events, keep),
        *[F.when(ok & F.col("action").isNotNull(), F.col(c)).alias(c) for c in S.AUTH_COLUMNS],
        reason.alias("reason"),
    )


def unparsed_lines(web_lines: DataFrame, auth_lines: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Raw lines that ingestion drops or quarantines, with position and reason."""
    position = ["host", "source_file", "line_no", "line"]
    web = web_line_outcomes(web_lines, keep=position).select(F.lit("web").alias("log"), *position, "reason")
    auth = auth_line_outcomes(auth_lines, year, keep=position).select(F.lit("auth").alias("log"), *position, "reason")
    return web.unionByName(auth).where(F.col("reason").isNotNull())


def count_by_reason(unparsed: DataFrame) -> DataFrame:
    return unparsed.groupBy("log", "reason").agg(F.count(F.lit(1)).alias("line_count"))


# ---------------------------------------------------------------------------
# Password attempts for the allow-list audit
# ---------------------------------------------------------------------------


def lenient_lines(lines: DataFrame) -> DataFrame:
    """Lines with undecodable bytes (U+FFFD) removed; nothing else changes."""
    return lines.withColumn("line", drop_replacement_chars("line"))


def login_attempts(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Password failures and successes found anywhere in any line.

    Whatever the header or process name, each line yields 0, 1 or 2 rows:
    its first failed-password match (``success`` false) and its first
    accepted-password match (``success`` true), both only when the port is
    followed by `` ssh2``.  ``line`` is returned trimmed.
    """
    line = trim_ws("line")
    trimmed = evaluate_once(lines, keep, {"line": line})
    text = F.col("line")
    matched = _matches(
        trimmed,
        [*keep, "line"],
        {
            "_failed": _match(text, P.FAILED_HINT, P.AUDIT_FAILED),
            "_accepted": _match(text, P.ACCEPTED_HINT, P.AUDIT_ACCEPTED),
        },
    )

    def attempt(m: str, success: bool) -> Column:
        return F.struct(
            _token(F.col(m), -4).alias("ip"), _token(F.col(m), -6).alias("user"), F.lit(success).alias("success")
        )

    found = F.filter(
        F.array(attempt("_failed", False), attempt("_accepted", True)), lambda a: a["user"].isNotNull()
    )
    return matched.select(*_keep(matched, keep), "line", F.inline(found)).select(
        *_keep(matched, keep), "ip", "user", "success", "line"
    )


def for_ip(attempts: DataFrame, ip: str | None = None) -> DataFrame:
    """Limit attempts to one address, compared exactly; None or '' keeps all."""
    if not ip:
        return attempts
    return attempts.where(F.col("ip") == F.lit(ip))
