"""Uniform shuffle of a table into shards of exact size.

A uniform random permutation that is cut into cells can be made without a
global sort.  How many rows of each source block fall into each cell follows
the multivariate hypergeometric distribution, so the whole *communication
matrix* (blocks x cells) is drawn first, with exact row and column sums.  Each
block then permutes its own rows and deals them out by its row of the matrix;
after the exchange each cell permutes what it received.  No task ever holds
more than one block or one cell, and shard sizes are exact.

The matrix is drawn by halving: the column counts of a set of blocks are split
between its two halves, level by level, so the work spreads over tasks.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.text import read_corpus, unit_interval

# Rows that one block or one cell should hold, and rows for each count of the
# matrix.  In very large tables the second bounds the matrix, and blocks and
# cells grow with the square root of the rows.
ROWS_PER_CELL = 4096
ROWS_PER_COUNT = 16


def _bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _hypergeometric(total: Column, good: Column, draws: Column, u: Column) -> Column:
    """Number of ``good`` items among ``draws`` taken from ``total``, by inversion of ``u``.

    The probabilities are summed outwards from the mode as multiples of the
    mode's own, over nine standard deviations to either side.
    """
    rest, share = F.greatest(total, F.lit(1.0)), good / F.greatest(total, F.lit(1.0))
    deviation = F.sqrt(F.greatest(F.lit(0.0), draws * share * (1 - share) * (total - draws) / rest))
    low, high = F.greatest(F.lit(0.0), draws - (total - good)), F.least(good, draws)
    mode = F.greatest(low, F.least(high, F.floor((draws + 1) * (good + 1) / (total + 2)).cast("double")))
    reach = F.ceil(deviation * 9).cast("double") + 9
    plan = F.struct(
        total.alias("total"), good.alias("good"), draws.alias("draws"), u.alias("u"), mode.alias("mode"),
        F.least(high - mode, reach).alias("up"), F.least(mode - low, reach).alias("down"),
    )

    def draw(p: Column) -> Column:
        steps = F.sequence(F.lit(0), (p["up"] + p["down"]).cast("int"))

        def value(i: Column) -> Column:
            return F.when(i <= p["up"], p["mode"] + i).otherwise(p["mode"] - (i - p["up"]))

        def ratio(k: Column) -> Column:
            """Probability of ``k`` over that of ``k - 1``."""
            return (p["good"] - k + 1) * (p["draws"] - k + 1) / (k * (p["total"] - p["good"] - p["draws"] + k))

        def weight(before: Column, i: Column) -> Column:
            return (
                F.when(i == 0, F.lit(1.0))
                .when(i <= p["up"], before * ratio(value(i)))
                .otherwise(F.when(i == p["up"] + 1, F.lit(1.0)).otherwise(before) / ratio(value(i) + 1))
            )

        def add(state: Column, i: Column) -> Column:
            return _bind(weight(state["w"], i), lambda w: F.struct(w.alias("w"), (state["sum"] + w).alias("sum")))

        start = F.struct(F.lit(1.0).alias("w"), F.lit(0.0).alias("sum"))
        whole = F.aggregate(steps, start, add, lambda s: s["sum"])

        def pick(goal: Column) -> Column:
            def walk(state: Column, i: Column) -> Column:
                return F.when(state["sum"] >= goal, state).otherwise(
                    _bind(
                        weight(state["w"], i),
                        lambda w: F.struct(w.alias("w"), (state["sum"] + w).alias("sum"), value(i).alias("k")),
                    )
                )

            first = F.struct(F.lit(1.0).alias("w"), F.lit(0.0).alias("sum"), p["mode"].alias("k"))
            return F.aggregate(steps, first, walk, lambda s: s["k"])

        return _bind(whole * p["u"], pick)

    return _bind(plan, draw)


def _first_half(columns: Column, rows: Column, seed: Column) -> Column:
    """Column counts of the first half of a set of blocks, which holds ``rows`` rows."""

    def take(state: Column, i: Column) -> Column:
        good = F.element_at(columns, i).cast("double")
        u = unit_interval(F.xxhash64(seed, i))
        return _bind(
            _hypergeometric(state["total"], good, state["rows"], u),
            lambda k: F.struct(
                (state["total"] - good).alias("total"),
                (state["rows"] - k).alias("rows"),
                F.concat(state["out"], F.array(k.cast("long"))).alias("out"),
            ),
        )

    total = F.aggregate(columns, F.lit(0).cast("long"), lambda a, x: a + x).cast("double")
    start = F.struct(total.alias("total"), rows.cast("double").alias("rows"), F.array().cast("array<bigint>").alias("out"))
    return F.aggregate(F.sequence(F.lit(1), F.size(columns)), start, take, lambda s: s["out"])


def communication_matrix(block_sizes: DataFrame, blocks: int, cells: list[int], seed: int) -> DataFrame:
    """Rows of every block that go to every cell, as ``(block, counts)``.

    ``block_sizes`` has ``(block, count)`` for the blocks that hold rows;
    ``blocks`` is a power of two and ``cells`` lists the exact cell sizes.
    """
    known = F.map_from_entries(F.collect_list(F.struct("block", "count")))
    nodes = block_sizes.agg(known.alias("known")).select(
        F.lit(0).alias("block"),
        F.transform(
            F.sequence(F.lit(0), F.lit(blocks - 1)), lambda b: F.coalesce(F.try_element_at("known", b), F.lit(0).cast("long"))
        ).alias("sizes"),
        F.split(F.lit(",".join(map(str, cells))), ",").cast("array<bigint>").alias("counts"),
    )
    width, level = blocks, 0
    while width > 1:
        width, level = width // 2, level + 1
        left = F.slice("sizes", 1, width)
        rows = F.aggregate(left, F.lit(0).cast("long"), lambda a, x: a + x)
        nodes = nodes.withColumn("half", _first_half(F.col("counts"), rows, F.xxhash64(F.lit(seed), F.lit(level), "block")))
        first = F.struct(F.col("block"), left.alias("sizes"), F.col("half").alias("counts"))
        second = F.struct(
            (F.col("block") + width).alias("block"),
            F.slice("sizes", width + 1, width).alias("sizes"),
            F.zip_with("counts", "half", lambda a, b: a - b).alias("counts"),
        )
        nodes = nodes.select(F.explode(F.array(first, second)).alias("n")).select("n.*")
        if level % 6 == 4:  # enough sets of blocks to spread over tasks
            nodes = nodes.repartition(1 << level, "block")
    return nodes.select("block", "counts")


def shuffle_into_shards(rows: DataFrame, key: str, shards: int = 16, seed: int = 17) -> DataFrame:
    """Deal ``rows`` into ``shards`` shards in uniformly random order.

    Adds ``shard`` (from 0) and ``slot`` (place within the shard, without gaps,
    from 0); input columns of these names are replaced.  Shard sizes differ by
    one row at most.  The order depends only on the rows and the seed, so a
    rerun or a lost task gives the same shards.  Rows that share a key, null
    keys included, are numbered by a hash of their other columns (maps, which
    have none, aside) and shuffled one by one.  An empty table gives an empty
    table.
    """
    kept = rows.drop("shard", "slot")
    n = rows.count()
    wanted = max(1, min(n // ROWS_PER_CELL, isqrt(n // ROWS_PER_COUNT)))
    blocks = 1 << (wanted - 1).bit_length()
    per_shard = max(1, wanted // shards)
    totals = [n // shards + (s < n % shards) for s in range(shards)]
    cells = [t // per_shard + (c < t % per_shard) for t in totals for c in range(per_shard)]

    hashed = [F.col(f"`{f.name}`") for f in kept.schema if "map<" not in f.dataType.simpleString()]
    packed = kept.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.xxhash64(*hashed).alias("mark"))
    packed = packed.withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(blocks)).cast("int"))
    matrix = communication_matrix(packed.groupBy("block").count(), blocks, cells, seed).select(
        "block",
        _running("counts").alias("ends"),
    )
    # Permute each block, then deal its rows out by its row of the matrix.
    repeat = F.row_number().over(Window.partitionBy("block", "key").orderBy("mark"))
    order = Window.partitionBy("block").orderBy(F.xxhash64(F.lit(seed + 1), "key", "repeat"), "key", "repeat")
    dealt = (
        packed.repartition("block")
        .withColumn("repeat", repeat)
        .withColumn("rank", F.row_number().over(order) - 1)
        .join(matrix, "block")
        .select("row", "key", "repeat", _cell_of("rank", "ends", len(cells)).alias("cell"))
    )
    # Permute each cell; its slots follow those of the shard's earlier cells.
    order = Window.partitionBy("cell").orderBy(F.xxhash64(F.lit(seed + 2), "key", "repeat"), "key", "repeat")
    shard, place = F.floor(F.col("cell") / per_shard).cast("int"), F.col("cell") % per_shard
    total = F.lit(n // shards) + F.when(shard < n % shards, 1).otherwise(0)
    start = place * F.floor(total / per_shard) + F.least(place, total % per_shard)
    return dealt.select("row", shard.alias("shard"), (start + F.row_number().over(order) - 1).cast("long").alias("slot")).select(
        "row.*", "shard", "slot"
    )


def _running(counts: str) -> Column:
    """Running sums of an array."""
    ends = F.aggregate(
        counts,
        F.struct(F.lit(0).cast("long").alias("sum"), F.array().cast("array<bigint>").alias("out")),
        lambda s, x: F.struct((s["sum"] + x).alias("sum"), F.concat(s["out"], F.array(s["sum"] + x)).alias("out")),
        lambda s: s["out"],
    )
    return ends


def _cell_of(rank: str, ends: str, cells: int) -> Column:
    """First cell whose end lies beyond ``rank``, by binary search."""
    steps = [1 << i for i in reversed(range(cells.bit_length()))]

    def step(at: Column, width: Column) -> Column:
        inside = (at + width <= cells) & (F.try_element_at(F.col(ends), at + width) <= F.col(rank))
        return F.when(inside, at + width).otherwise(at)

    return F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0), step)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deal every document into 16 shards whose row counts differ by one at most.

    ``size`` is the UTF-8 length of the text (nothing for a null text) plus one
    and ``text_crc32`` its checksum (0 for a null text).  ``grown_shard`` is
    null: under the law ``rows`` adding a shard moves every row anew.
    """
    documents = read_corpus(spark, source_dir).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0).cast("long")).alias("text_crc32"),
    )
    return shuffle_into_shards(documents, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
