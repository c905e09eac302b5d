"""Conversations from messages that quote each other.

Replies repeat earlier text behind ``>`` signs, one more for each level of
nesting. Messages are cut into passages of one level; a quoted passage is
looked up, by a hash of its normalised text, among what earlier messages said
themselves. That tells which message a reply answers, and the quotes can go.
Everything here is DataFrame expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepflow.llm.storage import stored

_MARKS = r"^(?:[ \t]*>)*"

# Message numbers that are searched together: one phrase can fill a long conversation.
SPAN = 1_000


def passages(text: Column) -> Column:
    """Array of ``level, body, lines``: runs of lines with as many ``>`` signs, all blank or none.

    ``lines`` are as they came, ``body`` is without signs and outer spaces; joined
    by line breaks, the ``lines`` of all passages give the text again.
    """
    lines = F.transform(F.split(text, r"\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), r"[^>]", "")).alias("level"),
        F.trim(F.regexp_replace(F.regexp_replace(line, _MARKS, ""), r"\s+", " ")).alias("body"), line.alias("line")))

    def cut(all_lines: Column) -> Column:
        def starts_here(i: Column) -> Column:
            one, before = F.get(all_lines, i), F.get(all_lines, i - 1)
            return (i == 0) | (one["level"] != before["level"]) | ((one["body"] == "") != (before["body"] == ""))

        starts = F.filter(F.sequence(F.lit(0), F.size(all_lines) - 1), starts_here)

        def passage(at: Column, first: Column, k: Column) -> Column:
            run = F.slice(all_lines, first + 1, F.coalesce(F.get(at, k + 1), F.size(all_lines)) - first)
            return F.struct(F.get(all_lines, first)["level"].alias("level"),
                            F.trim(F.array_join(run["body"], " ")).alias("body"), F.array_join(run["line"], "\n").alias("lines"))

        return F.transform(F.array(starts), lambda at: F.transform(at, lambda first, k: passage(at, first, k)))[0]

    return F.transform(F.array(lines), cut)[0]


def digest(body: Column) -> Column:
    """Hash of a passage's ``body``, which has single spaces, without regard to case."""
    return F.xxhash64(F.lower(body))


def _without(parts: Column, quoted: Column) -> Column:
    """The text of ``parts`` without quotes whose digest is in ``quoted``, and without the blank lines after them."""
    goes = lambda p: (p["level"] > 0) & F.array_contains(quoted, digest(p["body"])) & (p["body"] != "")
    stays = lambda p, i: ~goes(p) & ((p["body"] != "") | (i == 0) | ~goes(F.get(parts, i - 1)))
    kept = F.array_join(F.filter(parts, stays)["lines"], "\n")
    return F.regexp_replace(kept, r"(?:\n[ \t\r]*)+$", "")


def _threads(links: DataFrame) -> DataFrame:
    """Add ``thread``, the message at the top of each reply chain, by doubling the steps up.

    Replies that have reached the top leave the search.
    """
    climbing = stored(links.withColumn("thread", F.col("parent")), "threads")
    done = climbing.limit(0)
    while True:
        above = done.union(climbing).select("conversation", F.col("message").alias("thread"),
                                            F.col("thread").alias("above"))
        higher = stored(climbing.join(above, ["conversation", "thread"], "left").select(
            "conversation", "message", "parent", "thread", "above"), "threads")
        done = done.union(higher.where("above is null").drop("above"))
        climbing = higher.where("above is not null").select("conversation", "message", "parent",
                                                            F.col("above").alias("thread"))
        if climbing.isEmpty():
            return done


def _sources(each: DataFrame) -> DataFrame:
    """``conversation, message, level, digest, source``: the latest earlier message that said each quoted passage.

    ``each`` has ``conversation, message, level, digest``. The search goes
    through a span of messages, then through the latest of each span before it.
    """
    keys = ["conversation", "digest", "span"]
    once = (each.groupBy("conversation", "digest", "message")
            .agg(F.max(F.when(F.col("level") == 0, F.col("message"))).alias("said"),
                 F.min(F.when(F.col("level") > 0, F.col("level"))).alias("level"))
            .withColumn("span", F.floor(F.col("message") / SPAN)))
    before = lambda by, order: Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    spans = (once.groupBy(*keys).agg(F.max("said").alias("said"))
             .select(*keys, F.max("said").over(before(keys[:2], "span")).alias("earlier")).where("earlier is not null"))
    return (once.withColumn("near", F.max("said").over(before(keys, "message"))).where("level is not null")
            .join(spans, keys, "left")
            .select("conversation", "message", "level", "digest", F.coalesce("near", "earlier").alias("source"))
            .where("source is not null"))


def _places(replies: DataFrame) -> DataFrame:
    """Add ``place``, a reply's number in its thread; long threads are counted in spans of messages."""
    keys = ["conversation", "thread", "span"]
    spanned = replies.withColumn("span", F.floor(F.col("message") / SPAN))
    before = Window.partitionBy(*keys[:2]).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    earlier = spanned.groupBy(*keys).count().select(*keys, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    own = F.row_number().over(Window.partitionBy(*keys).orderBy("message"))
    return (spanned.withColumn("own", own).join(earlier, keys)
            .select(*replies.columns, (F.col("own") + F.col("earlier")).alias("place")))


def link_replies(messages: DataFrame, conversation_col: str, order_col: str, text_col: str = "text",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """``conversation, message, parent, thread, place, text`` and the columns of ``keep`` for every message.

    ``order_col`` is an integer that numbers a conversation's messages in time.
    ``parent`` is the message that a reply quotes at the lowest level, the
    latest of several; null if it quotes none. ``thread`` is the message its
    chain of replies goes back to and ``place`` its number there, from 0: sorted by
    them, every reply follows what it answers. ``text`` is the message as it came
    but for the quotes that were found in earlier messages; it is null for a null
    text and empty if there is nothing else.

    A quoted passage belongs to the latest earlier message that said it, so a
    phrase that everybody uses makes no link to each of them. Quotes of text that no
    earlier message has link to nothing and stay, as may be code or mail from
    elsewhere; so do those of messages without number or conversation.
    """
    cut = messages.select(F.col(conversation_col).alias("conversation"), F.col(order_col).cast("long").alias("message"),
                          F.col(text_col).alias("whole"), *[F.col(c).alias(f"kept_{c}") for c in keep])
    each = stored(cut.where("conversation is not null and message is not null")
                  .select("conversation", "message", F.explode(passages(F.col("whole"))).alias("p")).where("p.body != ''")
                  .select("conversation", "message", "p.level", digest(F.col("p.body")).alias("digest")), "passages")
    links = stored(_sources(each).groupBy("conversation", "message").agg(
        F.max(F.struct(-F.col("level"), "source"))["source"].alias("parent"), F.collect_set("digest").alias("quoted")), "links")
    threads = _places(_threads(links.drop("quoted"))).join(links.drop("parent"), ["conversation", "message"])
    text = F.when(F.col("quoted").isNull(), F.col("whole")).otherwise(
        F.transform(F.array(F.struct(passages(F.col("whole")).alias("parts"), "quoted")), lambda m: _without(m["parts"], m["quoted"]))[0])
    return (cut.join(threads, ["conversation", "message"], "left")
            .select("conversation", "message", "parent", F.coalesce("thread", "message").alias("thread"),
                    F.coalesce("place", F.lit(0)).alias("place"), text.alias("text"),
                    *[F.col(f"kept_{c}").alias(c) for c in keep]))
