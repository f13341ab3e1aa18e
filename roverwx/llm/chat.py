"""Formatting conversations as training windows of a token budget.

Prefix sums of the turns' tokens decide everything: a window takes the new
turns whose sums fall into its stretch, and before them repeats the latest
turns that fit into a history of limited length.  A leading system turn opens
every window of its conversation.  Only the texts of new assistant turns are
training targets, so a target that a later window repeats is masked there.

Turns are marked as ``<|im_start|>role`` and ``<|im_end|>``.  Where a text
itself holds such a mark, a backslash is added after its ``<``; taking one
away gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from roverwx.session import stored

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
SYSTEM, TARGET = "system", "assistant"
#: Turn numbers and tokens that one task takes of a conversation at a time.
TURNS_AT_ONCE, BUDGETS_AT_ONCE = 512, 64


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|(im_start|im_end)\|>", r"<\\$1|$2|>")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|(im_start|im_end)\|>", r"<$1|$2|>")


def head_of(role: Column) -> Column:
    return F.concat(F.lit(OPEN), F.url_encode(role), F.lit("\n"))


def turn_tokens(text: Column) -> Column:
    """Words and punctuation marks of a turn, and 4 for its marks."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]")).cast("long") + 4


def with_sums(turns: DataFrame) -> DataFrame:
    """Add to each turn its ``place`` in the conversation and the tokens ``start`` before it.

    Long conversations are cut by turn number: sums over the cuts, then sums inside each.
    """
    cut = F.coalesce(F.floor(F.col("turn") / TURNS_AT_ONCE), F.lit((1 << 62)))
    turns = turns.withColumn("cut", cut)
    earlier = W.partitionBy("conv").orderBy("cut").rowsBetween(W.unboundedPreceding, -1)
    before = lambda value, over: F.coalesce(F.sum(value).over(over), F.lit(0))
    cuts = turns.groupBy("conv", "cut").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n")).select(
        F.col("conv").alias("of"), F.col("cut").alias("at"), before("tokens", earlier).alias("cut_start"), before("n", earlier).alias("cut_place"))
    inside = W.partitionBy("conv", "cut").orderBy(F.col("turn").asc_nulls_last(), "role", "text").rowsBetween(W.unboundedPreceding, -1)
    return turns.join(cuts, F.col("conv").eqNullSafe(F.col("of")) & (F.col("cut") == F.col("at"))).select(
        "conv", "role", "text", "tokens", (F.col("cut_start") + before("tokens", inside)).alias("start"),
        (F.col("cut_place") + before(F.lit(1), inside)).alias("place"))


def chat_windows(turns: DataFrame, budget: int = 1024, history: int = 256) -> DataFrame:
    """Training windows of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``first_turn`` (place of the first new turn, from 0),
    ``repeated_turns`` (how many turns the window opens with that earlier ones
    hold too), ``text`` and ``loss_spans``, the ``start`` and ``end`` of each
    target in characters.

    A window holds at most ``budget`` tokens; only a turn that is too long for
    that beside the system turn exceeds it, whole and without history.  Turns of equal number are
    ordered by role and text, those without number come last, null roles and
    texts are empty, and rows with a null ``conv_id`` form one conversation.
    """
    texts = stored(with_sums(turns.select(
        F.col("conv_id").alias("conv"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("tokens", turn_tokens(F.col("text")))), "chat-turns")
    leads = (F.col("place") == 0) & (F.col("role") == SYSTEM)
    systems = texts.filter(leads).select(
        F.col("conv").alias("of"), F.col("tokens").alias("system_tokens"), F.concat(head_of(F.col("role")), escaped(F.col("text")), F.lit(CLOSE + "\n")).alias("system"))

    # Turns of at most ``stretch`` tokens that start within one stretch fill twice its length at most.
    stretch = F.greatest(F.lit(1), F.floor((budget - history - F.coalesce("system_tokens", F.lit(0))) / 2))
    # Windows are laid out without the texts, which join again when it is settled where they go.
    placed = texts.drop("text").join(systems.drop("system"), F.col("conv").eqNullSafe(F.col("of")), "left").drop("of").withColumn("stretch", stretch)
    placed = placed.withColumn("long", F.col("tokens") > F.col("stretch")).withColumn("part", F.floor(F.col("start") / F.col("stretch")))
    # A long turn splits its stretch; the turns on both sides of it are told apart by their order.
    in_part = W.partitionBy("conv", "part").orderBy("start")
    placed = placed.withColumn("split", F.sum(F.col("long").cast("int")).over(in_part)).withColumn(
        "window", F.min("start").over(W.partitionBy("conv", "part", "split", "long")))

    # A turn is history of the later windows that start within ``history`` tokens of its own start.
    span = BUDGETS_AT_ONCE * budget
    block = F.floor(F.col("start") / span)
    near = F.when(F.col("start") % span <= history, F.array(block, block - 1)).otherwise(F.array(block))
    ahead = W.partitionBy("conv", "block").orderBy("start").rangeBetween(1, history)
    # A long turn leaves less room for history, or none.
    room = F.greatest(F.lit(0), F.least(F.lit(history), budget - F.coalesce("system_tokens", F.lit(0)) - F.when(F.col("long"), F.col("tokens")).otherwise(0)))
    opens = F.when(F.col("window") == F.col("start"), F.struct("start", room.alias("room")))
    later = F.transform(F.filter(F.collect_list(opens).over(ahead), lambda w: w.start - F.col("start") <= w.room), lambda w: w.start)
    shared = (
        placed.withColumn("block", F.explode(near)).withColumn("later", F.when(leads, F.array().cast("array<bigint>")).otherwise(later))
        .filter(F.col("block") == block)
        .select(F.col("conv").alias("of"), F.col("place").alias("at"), F.col("window").alias("own"),
                F.concat(F.array("window"), F.filter("later", lambda w: w != F.col("window"))).alias("windows"))
        .join(texts, F.col("of").eqNullSafe(F.col("conv")) & (F.col("at") == F.col("place")))
        .select("conv", "role", "text", "start", "place", "own", F.explode("windows").alias("window")))

    head, text = head_of(F.col("role")), escaped(F.col("text"))
    pieces = shared.withColumns({"head": head, "body": text, "new": F.col("own") == F.col("window")}).withColumn(
        "piece", F.concat("head", "body", F.lit(CLOSE + "\n")))
    before = F.coalesce(F.sum(F.length("piece")).over(
        W.partitionBy("conv", "window").orderBy("start").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    target = F.col("new") & (F.col("role") == TARGET)
    begin = F.col("at") + F.length("head")
    windows = pieces.withColumn("at", before).groupBy("conv", "window").agg(
        F.min(F.when(F.col("new"), F.col("place"))).alias("first_turn"), F.sum((~F.col("new")).cast("int")).alias("repeated"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("start", "piece"))), lambda p: p.piece), "").alias("text"),
        F.sort_array(F.collect_list(F.when(target, F.struct(begin.alias("start"), (begin + F.length("body")).alias("end"))))).alias("spans"))

    opened = (F.col("first_turn") > 0) & F.col("system").isNotNull()
    opening = F.when(opened, F.col("system")).otherwise("")
    shift = F.length(opening)
    return windows.join(systems, F.col("conv").eqNullSafe(F.col("of")), "left").select(
        F.col("conv").alias("conv_id"), "first_turn", (F.col("repeated") + opened.cast("int")).alias("repeated_turns"),
        F.concat(opening, "text").alias("text"),
        F.transform("spans", lambda s: F.struct((s.start + shift).alias("start"), (s.end + shift).alias("end"))).alias("loss_spans"))


def turns_of(text: Column) -> Column:
    """The turns of a window's text as an array of ``role`` and ``text``."""
    pieces = F.filter(F.split(text, r"<\|im_end\|>\n", -1), lambda p: p.startswith(OPEN))
    role = lambda p: F.substring_index(p, "\n", 1)
    return F.transform(pieces, lambda p: F.struct(
        F.url_decode(F.substring(role(p), F.lit(len(OPEN) + 1), F.length(p))).alias("role"),
        unescaped(F.substring(p, F.length(role(p)) + 2, F.length(p))).alias("text")))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read the windows of ``chat_windows`` back and sum up each conversation.

    ``turns_sha256`` covers role and text of every turn, each followed by a
    line break, ``loss_sha256`` all target texts; both are those of the
    original texts if nothing was lost, changed or learned twice.
    """
    new = F.slice(turns_of(F.col("text")), F.col("repeated_turns") + 1, F.length("text") + 1)
    target = F.transform("loss_spans", lambda s: unescaped(F.substring(F.col("text"), (s.start + 1).cast("int"), (s.end - s.start).cast("int"))))
    read = windows.withColumn("new", new).select(
        "conv_id", "first_turn", F.size("new").cast("long").alias("turns"), F.length("text").cast("long").alias("chars"),
        F.array_join(F.transform("new", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "").alias("said"),
        F.array_join(target, "").alias("learned"))
    joined = lambda name: F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("first_turn", name))), lambda w: w[name]), "")
    return read.groupBy("conv_id").agg(
        F.sum("turns").alias("n_turns"), joined("said").alias("said"), joined("learned").alias("learned"), F.sum("chars").alias("formatted_chars"),
    ).select("conv_id", "n_turns", F.sha2("said", 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
             F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
