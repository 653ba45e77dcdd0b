"""Mixing sources to target weights in fixed-length blocks of words.

The words of each source form one stream, cut into blocks of equal length.
The mix is a row of slots, dealt into output shards, and every slot takes one
block of one source.  Which sources meet in a shard is a multinomial draw made
without replacement: each source has exactly the slots its target asks for,
and a pseudorandom permutation deals them to the shards.  A second
permutation, one for each source and pass, says which block a slot takes, so
no random numbers are stored and a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from microtab.llm.offsets import with_running_total
from microtab.session import ensure_checkpoint_dir

SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"
BLOCK_WORDS = 256
SHARD_SLOTS = 4_096
SLOT_CHUNK = 100_000


def source_targets(
    sizes: DataFrame, share: float = 1.5, weights: tuple[float, ...] = (3.0, 1.0, 2.0), most: float = 2.0
) -> DataFrame:
    """Words each source should give: ``source``, ``source_no``, ``source_size``, ``target``.

    ``sizes`` has a ``source`` and a ``size`` for each document.  Sources in
    code-point order, null last, take the weights in turn and share
    ``share`` times all words by weight.  No target passes ``most`` times its
    source's size; what is cut off there goes to the other sources by weight.
    Windows here run over one row for each source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    turn = F.array(*[F.lit(float(w)) for w in weights])
    weighed = (
        sources.withColumn("source_no", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(turn, ((F.col("source_no") - 1) % len(weights) + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * F.lit(most))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(share))
    )
    # Filling all sources at the same rate per weight, they reach their limits
    # in the order of full_at; the level is what the sources not yet full get.
    filling = Window.orderBy("full_at", "source_no")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(0, Window.unboundedFollowing)
    levels = weighed.withColumn(
        "level",
        (F.col("wanted") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest),
    )
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source_no", "level"))).over(everything)
    return levels.withColumn("final", level["level"]).select(
        "source", "source_no", "source_size",
        F.least("limit", F.coalesce(F.col("final") * F.col("weight"), F.col("limit"))).alias("target"),
    )


def with_permuted(rows: DataFrame, index: str, length: str, keys: list[Column], out: str) -> DataFrame:
    """Add ``out``: the place of ``index`` in a pseudorandom permutation of 0 .. length-1.

    The numbers are laid out in rows of about the square root of ``length``;
    each row is rotated by a hash, and the grid is then read by columns.  Both
    steps are one-to-one for every length, so no number is lost or doubled.
    """
    x, n = F.col(out), F.col(length)
    rows = rows.withColumns({out: F.col(index), "grid_width": F.greatest(F.lit(1), F.floor(F.sqrt(n)))})
    for turn in range(3):
        rows = rows.withColumns({"grid_row": F.expr(f"{out} div grid_width"), "grid_col": x % F.col("grid_width")})
        width = F.least(F.col("grid_width"), n - F.col("grid_row") * F.col("grid_width"))
        turned = F.pmod(F.col("grid_col") + F.pmod(F.xxhash64(*keys, F.lit(turn), "grid_row"), width), width)
        rows = rows.withColumn("grid_col", turned)
        column_start = F.col("grid_col") * F.expr(f"{length} div grid_width") + F.least(
            F.col("grid_col"), n % F.col("grid_width")
        )
        rows = rows.withColumn(out, (column_start + F.col("grid_row")).cast("long"))
    return rows.drop("grid_width", "grid_row", "grid_col")


def draw_slots(targets: DataFrame, seed: int = 17) -> DataFrame:
    """The mix as slots: ``out_shard``, ``out_slot``, ``source_no``, ``pass``, ``block``, ``slot_words``.

    A source is read in passes; each pass takes every block at most once, so
    no word comes up more often than there are passes.  The last slot of a
    source is cut to the words still missing, so the words taken equal the
    whole part of the target.
    """
    passes = (
        targets.withColumn("quota", F.floor("target"))
        .filter("quota > 0")
        .withColumn("pass", F.explode(F.expr("sequence(0, (quota - 1) div source_size)")))
        .withColumn("pass_words", F.least(F.col("source_size"), F.expr("quota - pass * source_size")))
        .withColumn("slots", F.expr(f"(pass_words + {BLOCK_WORDS - 1}) div {BLOCK_WORDS}"))
        .withColumn("full_blocks", F.expr(f"source_size div {BLOCK_WORDS}"))
    )
    in_order = Window.orderBy("source_no", "pass").rowsBetween(Window.unboundedPreceding, -1)
    passes = passes.withColumns(
        {
            "first_slot": F.coalesce(F.sum("slots").over(in_order), F.lit(0)),
            "all_slots": F.sum("slots").over(Window.partitionBy(F.lit(0))),
        }
    )
    chunks = passes.withColumn("chunk", F.explode(F.expr(f"sequence(0, (slots - 1) div {SLOT_CHUNK})")))
    slots = (
        chunks.repartition("source_no", "pass", "chunk")
        .withColumn(
            "i", F.explode(F.expr(f"sequence(chunk * {SLOT_CHUNK}, least(slots, (chunk + 1) * {SLOT_CHUNK}) - 1)"))
        )
        .withColumn("slot_words", F.expr(f"least({BLOCK_WORDS}, pass_words - i * {BLOCK_WORDS})"))
        .withColumn("place", F.col("first_slot") + F.col("i"))
    )
    # The short block at the end of a source keeps its place as the last of a pass.
    slots = slots.withColumn("to_permute", F.greatest("full_blocks", F.col("i") + 1))
    slots = with_permuted(slots, "i", "to_permute", [F.lit(seed), F.col("source_no"), F.col("pass")], "drawn")
    slots = with_permuted(slots, "place", "all_slots", [F.lit(seed)], "out_place")
    return slots.select(
        F.expr(f"out_place div {SHARD_SLOTS}").alias("out_shard"),
        (F.col("out_place") % SHARD_SLOTS).alias("out_slot"),
        "source_no", "pass",
        # Never null: a null test on the join key would repeat the whole permutation.
        F.coalesce(F.when(F.col("i") < F.col("full_blocks"), F.col("drawn")), "full_blocks", F.lit(0)).alias("block"),
        "slot_words",
    )


def _sized(docs: DataFrame) -> DataFrame:
    """Key, source and word count of every document, stored once so that texts are read once."""
    ensure_checkpoint_dir(docs.sparkSession)
    return docs.select(
        "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", "source", "text").alias("row_key"),
    ).checkpoint()


def _pieces(sized: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """What the mix takes of each document: one row for each of its blocks and slots.

    ``piece_start`` counts the document's words from 0; ``piece_words`` is null
    where no slot takes the block.
    """
    known = sized.join(targets.withColumnRenamed("source", "target_source"), F.col("source").eqNullSafe(F.col("target_source")))
    placed = with_running_total(
        known.filter("size > 0").drop("target_source", "source"),
        "source_no", ["row_key"], F.col("size"), "stream_start", sized.count(),
    )
    blocks = placed.withColumn(
        "block",
        F.explode(F.expr(f"sequence(stream_start div {BLOCK_WORDS}, (stream_start + size - 1) div {BLOCK_WORDS})")),
    ).withColumns(
        {
            "lo": F.expr(f"greatest(stream_start - block * {BLOCK_WORDS}, 0)"),
            "hi": F.expr(f"least(stream_start + size - block * {BLOCK_WORDS}, {BLOCK_WORDS})"),
        }
    )
    # Spark takes the slots for as few as the sources they are made from, and would broadcast them.
    taken = blocks.join(draw_slots(targets, seed).hint("merge"), ["source_no", "block"], "left")
    n_words = F.least("hi", "slot_words") - F.col("lo")
    return taken.withColumns(
        {
            "piece_start": F.expr(f"block * {BLOCK_WORDS} + lo - stream_start"),
            "piece_words": F.when(F.col("slot_words").isNotNull() & (n_words > 0), n_words),
        }
    )


def mix_report(docs: DataFrame, seed: int = 17, **targets_by) -> DataFrame:
    """Words the mix takes of every document, repeats counted.

    Takes ``doc_id``, ``text`` and ``source`` and returns ``doc_id``,
    ``size``, ``source_size``, ``target``, ``taken`` and ``out_shard``, the
    first shard of the mix that holds words of it (null if none does).  Documents without
    words (null, empty or blank texts) have size 0 and nothing taken; a null
    source is a source of its own; repeated rows are documents of their own.
    """
    sized = _sized(docs)
    targets = source_targets(sized, **targets_by)
    keys = ["doc_id", "size", "source_size", "target"]
    pieces = _pieces(sized, targets, seed)
    taken = (
        pieces.groupBy(*keys, "source_no", "stream_start")
        .agg(F.coalesce(F.sum("piece_words"), F.lit(0)).cast("long").alias("taken"),
             F.min(F.when(F.col("piece_words").isNotNull(), F.col("out_shard"))).alias("out_shard"))
        .select(*keys, "taken", "out_shard")
    )
    empty = sized.filter("size = 0").join(
        targets.withColumnRenamed("source", "target_source"), F.col("source").eqNullSafe(F.col("target_source"))
    )
    return taken.unionByName(empty.select(*keys, F.lit(0).cast("long").alias("taken")), allowMissingColumns=True)


def mix_documents(docs: DataFrame, seed: int = 17, **targets_by) -> DataFrame:
    """The mixed corpus in the columns of ``docs``: one row for each document and pass.

    A row's text holds the words that the pass takes, in their order and with
    the white space after them; a document taken whole keeps its text as it
    is.  Documents of which nothing is taken are absent, and so are documents
    without words.  ``n_chars``, where present, follows the text.

    Rows lie in the order drawn: each shard of the mix is in one partition, and
    there a row stands at the slot of its first words.
    """
    sized = _sized(docs)
    runs = (
        _pieces(sized, source_targets(sized, **targets_by), seed)
        .filter("piece_words is not null")
        .groupBy("row_key", "source_no", "stream_start", "pass", "size")
        .agg(
            F.sum("piece_words").alias("mix_words"),
            F.array_sort(F.collect_list(F.struct("piece_start", "piece_words"))).alias("mix_pieces"),
            F.min_by(F.struct("out_shard", "out_slot"), "piece_start").alias("mix_place"),
        )
        .select(
            F.col("row_key").alias("mix_key"), "mix_words", "mix_pieces", F.col("size").alias("mix_size"),
            F.col("mix_place.out_shard").alias("mix_shard"), F.col("mix_place.out_slot").alias("mix_slot"),
        )
    )
    texts = docs.withColumn("mix_row", F.xxhash64("doc_id", "source", "text")).dropDuplicates(["mix_row"])
    mixed = texts.join(runs, F.col("mix_row") == F.col("mix_key"))
    words = F.regexp_extract_all("text", F.lit(f"{WORD}[{SPACE}]*"), F.lit(0))
    part = F.array_join(
        F.flatten(
            F.transform("mix_pieces", lambda p: F.slice(words, (p["piece_start"] + 1).cast("int"), p["piece_words"].cast("int")))
        ),
        "",
    )
    mixed = mixed.withColumn("text", F.when(F.col("mix_words") == F.col("mix_size"), F.col("text")).otherwise(part))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.repartition("mix_shard").sortWithinPartitions("mix_shard", "mix_slot").select(*docs.columns)
