"""Message templates of the SSH lines that parsing drops.

Messages with the same number of tokens form a tree, one level a token.  A token
with a digit is a wildcard from the start; where more than ten different other
tokens follow the same beginning, they become one too.  The tree grows one level
at a time for all messages at once.  Only branches with more than ten different
messages go on: in a smaller one no token can vary that much, so its messages
are final.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seclog.functions.text import NWS, trim_ws
from seclog.operators.parse import DEFAULT_YEAR, NO_ACTION, NO_MATCH, auth_line_outcomes
from seclog.session import shared_dir

WILDCARD = "<*>"
MOST_VARIANTS = 10


def dropped_messages(lines: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Tokens of every non-empty line that parsing drops, those with a digit as
    wildcards, counted per host."""
    outcomes = auth_line_outcomes(lines, year, keep=["host", "received_at", "line"])
    dropped = outcomes.where(F.col("reason").isin(NO_MATCH, NO_ACTION))
    dropped = dropped.select("host", "received_at", trim_ws("line").alias("line"))
    start = F.instr("line", "]: ")
    message = F.when(start > 0, F.substr("line", start + 3)).otherwise(F.col("line"))
    tokens = F.regexp_extract_all(message, F.lit(f"(?U){NWS}+"), F.lit(0))
    masked = F.transform(tokens, lambda t: F.when(t.rlike("[0-9]"), WILDCARD).otherwise(t))
    return (
        dropped.where("line <> ''")
        .groupBy("host", masked.alias("message"))
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )


def grow_templates(messages: DataFrame, most_variants: int = MOST_VARIANTS) -> DataFrame:
    """(message, template) for every distinct ``message``, both token arrays.

    Takes a few small jobs a level, for as many levels as there are tokens in
    the longest message that still has more than ``most_variants`` neighbours.
    """
    shared_dir(messages.sparkSession)
    open_rows = messages.select("message", F.col("message").alias("template")).distinct().checkpoint()
    done = open_rows.limit(0)
    level = 0
    while True:
        # Branches are told apart by their template up to this level.
        branch = [F.size("template").alias("tokens"), F.slice("template", 1, level).alias("branch")]
        rows = open_rows.select("message", "template", *branch, F.get("template", F.lit(level)).alias("next"))
        varied = F.col("next") != WILDCARD
        sizes = (
            rows.groupBy("tokens", "branch", "next")
            .agg(F.count(F.lit(1)).alias("messages"))
            .groupBy("tokens", "branch")
            .agg(F.sum("messages").alias("messages"), F.count_if(varied).alias("variants"))
            .checkpoint()
        )
        joined = rows.join(sizes, ["tokens", "branch"])
        goes_on = (F.col("messages") > most_variants) & (F.col("tokens") > level)
        done = done.union(joined.where(~goes_on).select("message", "template"))
        token = F.when(F.col("variants") > most_variants, WILDCARD).otherwise(F.col("next"))
        rest = F.expr(f"slice(template, {level + 2}, greatest(size(template) - {level + 1}, 0))")
        grown = F.concat("branch", F.array(token), rest)
        open_rows = joined.where(goes_on).select("message", grown.alias("template")).checkpoint()
        if open_rows.isEmpty():
            return done
        level += 1


def line_templates(lines: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Templates of dropped lines with their lines, hosts and time of receipt."""
    shared_dir(lines.sparkSession)
    messages = dropped_messages(lines, year).checkpoint()
    per_host = (
        messages.join(grow_templates(messages), "message")
        .groupBy(F.array_join("template", " ").alias("template"), "host")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.min("first_received").alias("first"),
            F.max("last_received").alias("last"),
        )
    )
    return per_host.groupBy("template").agg(
        F.sum("line_count").alias("line_count"),
        F.count("host").alias("host_count"),
        F.min("first").alias("first_received"),
        F.max("last").alias("last_received"),
    )
