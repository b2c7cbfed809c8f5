"""Chat formatting: conversations as training windows with a loss mask.

Running token sums cut a conversation between turns into spans that fit a
budget.  Every window starts with the conversation's system turn and the last
turns of the window before, which give context but are masked, so that each
assistant text is a target exactly once.  All of it is built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
# Strings that chat templates and tokenizers give a meaning.
CONTROLS = r"<\||</?s>|\[/?INST\]"
HISTORY, SYSTEM, NEW = 1, 0, 2


def escaped(text: Column) -> Column:
    """Put a backslash into control strings and double those that were there."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), rf"(?={CONTROLS})(.)", r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def estimated_tokens(text: Column) -> Column:
    """Words and punctuation marks, counted without a tokenizer."""
    return F.regexp_count(text, F.lit(r"\w+|[^\w\s]")).cast("long")


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 256, tokens=estimated_tokens) -> DataFrame:
    """One row per window of every conversation of ``turns`` (``conv_id``,
    ``turn``, ``role``, ``text``).

    Columns: ``conv_id``, ``window`` (rising in a conversation), ``formatted``,
    ``new_from`` (where, in characters from 0, turns begin that no earlier
    window had) and ``loss`` (an array of ``start`` and ``length`` of the
    assistant texts to learn from).

    Turns go by ``turn``, ties by role and text; repeated rows stay.  Null roles
    and texts count as empty, null ids as one conversation.  A window holds at
    most ``budget`` tokens unless a single turn is longer than a quarter of it;
    turns are never cut.  Other columns are not read.
    """
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("place", F.row_number().over(by_turn)).withColumn("size", tokens(F.col("text")) + 4)
    leads = (F.col("place") == 1) & (F.col("role") == "system")
    rows = rows.withColumn("system_size", F.max(F.when(leads, F.col("size"))).over(Window.partitionBy("conv_id")))
    before = F.sum(F.when(leads, 0).otherwise(F.col("size"))).over(by_turn.rowsBetween(Window.unboundedPreceding, 0)) - F.when(leads, 0).otherwise(F.col("size"))
    # A span ends at the first turn that starts beyond it, so it keeps room for a long last turn.
    span = F.greatest(F.lit(budget - history - budget // 4) - F.coalesce("system_size", F.lit(0)), F.lit(budget // 4))
    rows = rows.withColumn("before", before).withColumn("window", F.floor(F.col("before") / span))
    later = Window.partitionBy("conv_id").orderBy("window").rangeBetween(1, Window.unboundedFollowing)
    rows = rows.withColumn("next", F.struct(F.min("before").over(later).alias("before"), F.min("window").over(later).alias("window")))
    rows = rows.withColumn("last", F.max("window").over(Window.partitionBy("conv_id")))

    recalled = F.col("next.before").isNotNull() & (F.col("next.before") - F.col("before") <= history) & ~leads
    as_part = lambda window, kind: F.struct(window.cast("long").alias("window"), F.lit(kind).alias("kind"))
    empty = F.array().cast("array<struct<window:bigint,kind:int>>")
    again = F.when(recalled, F.array(as_part(F.col("next.window"), HISTORY))).when(leads & (F.col("last") > 0), F.transform(F.sequence(F.lit(1).cast("long"), F.col("last").cast("long")), lambda w: as_part(w, SYSTEM))).otherwise(empty)
    parts = rows.select("conv_id", "place", "role", "text", F.explode(F.concat(F.array(as_part(F.col("window"), NEW)), again)).alias("part")).select("conv_id", "place", "role", "text", "part.*")

    head = F.concat(F.lit(START), F.regexp_replace(escaped(F.col("role")), "\n", r"\\n"), F.lit("\n"))
    parts = parts.select("conv_id", "window", "place", "kind", "role", head.alias("head"), escaped(F.col("text")).alias("body"))
    parts = parts.withColumn("written", F.concat("head", "body", F.lit(END)))
    in_window = Window.partitionBy("conv_id", "window").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    parts = parts.withColumn("start", F.sum(F.length("written")).over(in_window) - F.length("written"))
    target = (F.col("kind") == NEW) & (F.col("role") == "assistant")
    found = parts.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(F.struct("place", "written"))).alias("written"),
        F.min(F.when(F.col("kind") == NEW, F.col("start"))).alias("new_from"),
        F.array_sort(F.collect_list(F.when(target, F.struct((F.col("start") + F.length("head")).alias("start"), F.length("body").cast("long").alias("length"))))).alias("loss"),
    )
    # A window between two that holds no turn of its own, after a very long turn, is left out.
    return found.where(F.col("new_from").isNotNull()).select("conv_id", "window", F.array_join("written.written", "").alias("formatted"), "new_from", "loss")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of ``role`` and ``text``."""
    pieces = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p != "")
    role = lambda p: F.substring_index(F.substring(p, len(START) + 1, 1 << 30), "\n", 1)
    return F.transform(pieces, lambda p: F.struct(unescaped(F.regexp_replace(role(p), r"(?<!\\)((?:\\\\)*)\\n", "$1\n")).alias("role"), unescaped(p.substr(len(START) + F.length(role(p)) + 2, F.length(p))).alias("text")))


def window_digests(windows: DataFrame) -> DataFrame:
    """Turns and targets of each conversation as its windows give them back: counts
    and digests to compare with the source before training."""
    new = read_turns(F.col("formatted").substr(F.col("new_from").cast("int") + 1, F.length("formatted")))
    learnt = F.array_join(F.transform("loss", lambda x: unescaped(F.col("formatted").substr(x.start.cast("int") + 1, x.length.cast("int")))), "")
    read = windows.select("conv_id", "window", new.alias("turns"), learnt.alias("learnt"), F.length("formatted").alias("chars"))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    whole = read.select("conv_id", "window", F.size("turns").alias("n"), written.alias("written"), "learnt", "chars").groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.array_sort(F.collect_list(F.struct("window", "written", "learnt"))).alias("all"), F.sum("chars").alias("formatted_chars")
    )
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    learnt = F.array_join("all.learnt", "")
    return whole.select("conv_id", "n_turns", digest(F.array_join("all.written", "")).alias("turns_sha256"), F.length(learnt).cast("long").alias("loss_chars"), digest(learnt).alias("loss_sha256"), "formatted_chars")
