"""Conversations as training text in windows of limited length.

A conversation's turns are laid end to end by a running sum of their tokens.
The stretch is cut wherever the budget is used up that the system turn and the
history leave, and a window holds the turns that lie inside one cut; a turn that
crosses a cut has a window of its own. Each window starts with the
conversation's system turn and up to ``history`` tokens of the turns before it,
fewer if a long turn needs the room, and the loss mask covers the assistant's texts
that are new in it, so each is learned once.

A turn is written ``<turn role="ROLE">TEXT</turn>`` and a newline. Inside roles
and texts ``&``, ``<`` and ``"`` are written as entities, so no text can open
or close a turn and reading back gives exactly what went in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 1024
HISTORY = 256
ENTITIES = (("&", "&amp;"), ("<", "&lt;"), ('"', "&quot;"))
OPENING, ROLE_END, CLOSING = '<turn role="', '">', "</turn>\n"
SYSTEM, ASSISTANT = "system", "assistant"


def escape(text: Column) -> Column:
    for plain, entity in ENTITIES:
        text = F.replace(text, F.lit(plain), F.lit(entity))
    return text


def unescape(text: Column) -> Column:
    for plain, entity in reversed(ENTITIES):
        text = F.replace(text, F.lit(entity), F.lit(plain))
    return text


def count_tokens(text: Column) -> Column:
    """Pieces of letters, digits and other signs, a close bound for what common vocabularies make of them."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,4}|\p{N}{1,3}|[^\s\p{L}\p{N}]")).cast("long")


def format_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Format conversations into windows.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns are taken in the order of ``turn`` (nulls first, ties
    by role and text), repeated rows are turns of their own, and null roles
    and texts are empty. Returns ``conv_id``, ``window`` (in order, with
    gaps), ``text``, ``n_context`` (turns at its start that are repeated) and
    ``loss``, an array of ``start`` (from 1) and ``length`` of the masked code
    points. A window has at most ``budget`` tokens, marks, system turn and
    history included, unless one new turn and the system turn alone have more.
    ``history`` is less than ``budget``.
    """
    if not 0 <= history < budget:
        raise ValueError("history must be at least 0 and less than budget")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    written = F.concat(F.lit(OPENING), escape(F.col("role")), F.lit(ROLE_END), escape(F.col("text")), F.lit(CLOSING))
    marked = (
        turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
        .withColumn("n", count_tokens(written))
        .select(
            "*",
            F.first(F.when(F.col("role") == SYSTEM, F.col("n")).otherwise(0)).over(order).alias("system_n"),
            F.row_number().over(order).alias("place"),
            F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("end"),
        )
        .withColumn("begin", F.col("end") - F.col("n"))
        # At most half of what the system turn leaves is history.
        .withColumn("history", F.greatest(F.least(F.lit(history), F.expr(f"({budget} - system_n) div 2")), F.lit(0)))
        .withColumn("room", F.greatest(budget - F.col("system_n") - F.col("history"), F.lit(1)))
        .withColumn("cut", F.expr("begin div room"))
        .withColumn("window", 2 * F.col("cut") + F.when(F.expr("(end - 1) div room") > F.col("cut"), 1).otherwise(0))
    )
    is_system = (F.col("place") == 1) & (F.col("role") == SYSTEM)
    # A turn may be history of the windows that begin within ``history`` tokens of its own begin.
    last = F.expr("2 * ((begin + history) div room) + 1")
    uses = marked.withColumn("own", F.col("window")).withColumn(
        "window", F.explode(F.when(is_system, F.array("own")).otherwise(F.sequence("own", F.greatest("own", last))))
    )
    role, text = escape(F.col("role")), escape(F.col("text"))
    turn = F.struct("place", "begin", role.alias("role"), text.alias("text"), (F.col("own") == F.col("window")).alias("new"))
    gathered = (
        uses.groupBy("conv_id", "window")
        .agg(
            F.sort_array(F.collect_list(turn)).alias("all"),
            F.least(
                F.max("history"), budget - F.max("system_n") - F.sum(F.when(F.col("own") == F.col("window"), F.col("n")))
            ).alias("history"),
        )
        .withColumn("first", F.array_min(F.transform(F.filter("all", lambda x: x["new"]), lambda x: x["begin"])))
        .where(F.col("first").isNotNull())
        .withColumn("turns", F.filter("all", lambda x: x["new"] | (x["begin"] >= F.col("first") - F.col("history"))))
    )
    system = marked.where(is_system).select(
        F.col("conv_id").alias("_conv"),
        F.array(
            F.struct("place", "begin", role.alias("role"), text.alias("text"), F.lit(False).alias("new"))
        ).alias("system"),
    )
    with_system = gathered.join(system, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").withColumn(
        "turns",
        F.when(F.col("system").isNull() | (F.col("turns")[0]["place"] == 1), F.col("turns")).otherwise(
            F.concat("system", "turns")
        ),
    )
    opened = F.transform(
        "turns",
        lambda x: F.struct(
            F.concat(F.lit(OPENING), x["role"], F.lit(ROLE_END)).alias("head"),
            x["text"].alias("text"),
            (x["new"] & (x["role"] == ASSISTANT)).alias("learned"),
        ),
    )
    begin = F.struct(F.lit(1).cast("long").alias("at"), F.expr("cast(array() as array<struct<start: long, length: long>>)").alias("loss"))

    def step(done: Column, x: Column) -> Column:
        start, length = done["at"] + F.char_length(x["head"]), F.char_length(x["text"]).cast("long")
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct(
            (start + length + len(CLOSING)).alias("at"),
            F.when(x["learned"], F.concat(done["loss"], span)).otherwise(done["loss"]).alias("loss"),
        )

    return with_system.withColumn("opened", opened).select(
        "conv_id",
        "window",
        F.array_join(F.transform("opened", lambda x: F.concat(x["head"], x["text"], F.lit(CLOSING))), "").alias("text"),
        F.size(F.filter("turns", lambda x: ~x["new"])).alias("n_context"),
        F.aggregate("opened", begin, step, lambda done: done["loss"]).alias("loss"),
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """Parse formatted windows: adds ``turns`` (``role`` and ``text`` of the new
    ones) and ``learned`` (the unescaped text under the loss mask)."""
    pieces = F.slice(F.split("text", F.lit(OPENING)), 2, 1 << 30)
    parsed = F.transform(
        F.filter(pieces, lambda _, i: i >= F.col("n_context")),
        lambda piece: F.struct(
            unescape(F.substring_index(piece, ROLE_END, 1)).alias("role"),
            unescape(
                F.substring(
                    piece,
                    F.instr(piece, ROLE_END) + len(ROLE_END),
                    F.char_length(piece) - F.instr(piece, ROLE_END) - len(ROLE_END) + 1 - len(CLOSING),
                )
            ).alias("text"),
        ),
    )
    learned = F.transform("loss", lambda x: unescape(F.substring(F.col("text"), x["start"].cast("int"), x["length"].cast("int"))))
    return windows.withColumns({"turns": parsed, "learned": F.array_join(learned, "")})


def digests(windows: DataFrame) -> DataFrame:
    """What a conversation reads back as, from its windows: the number of turns
    and SHA-256 digests of its turns and of its learned text."""
    lines = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    part = F.struct("window", lines.alias("turns"), "learned")
    read = read_windows(windows)
    return (
        read.groupBy("conv_id")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            F.sum(F.char_length("text")).alias("formatted_chars"),
            F.sort_array(F.collect_list(part)).alias("parts"),
        )
        .withColumn("learned", F.array_join("parts.learned", ""))
        .select(
            "conv_id",
            "n_turns",
            F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
            F.char_length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
