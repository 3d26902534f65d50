"""Sample a corpus to target weights by iterative proportional fitting.

Token counts are tabled by source, language and topic.  The table is raked:
scaled to each dimension's target in turn until the weights settle.  A
document's chance to be drawn is its cell's weight over the cell's tokens.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from stratalake.session import read_input

DIMENSIONS = ("source", "lang", "topic")
#: Exponent on each value's present share of tokens; below 1 lifts small values, 1 keeps the share.
TEMPER = {"source": 0.7, "lang": 0.7, "topic": 1.0}
#: Tokens to draw, as a share of all tokens.
BUDGET = 0.6
#: Topic of a text: the first whose marker it holds.
TOPIC_MARKERS = {"licensing": ("License", "Copyright"), "contacts": ("@",), "tables": (" | ",)}
#: Up to this many cells are raked in one task and broadcast.
FEW_CELLS = 20_000
SALTS = 32


def topic_of(text: Column, markers: Mapping[str, tuple[str, ...]] = TOPIC_MARKERS) -> Column:
    topic = F.lit("general")
    for name, words in reversed(markers.items()):
        holds = F.lit(False)
        for word in words:
            holds = holds | F.contains(text, F.lit(word))
        topic = F.when(holds, F.lit(name)).otherwise(topic)
    return topic


def _measured(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with their cell and words; a null value is a value of its own."""
    text = F.coalesce(F.col("text"), F.lit(""))
    values = {"source": F.col("source"), "lang": F.col("lang"), "topic": topic_of(text)}
    cell = [F.coalesce(F.concat(F.lit("="), v.cast("string")), F.lit("")).alias(d) for d, v in values.items()]
    return docs.select(F.struct("*").alias("doc"), F.struct(*cell).alias("cell"),
                       F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("n_tokens"))


def _targets(cells: DataFrame, dim: str, given: Mapping[str, float] | None, budget: float) -> DataFrame:
    """Tokens wanted of each value of ``dim``: the given shares, else the tempered present ones."""
    sums = cells.groupBy(dim).agg(F.sum("tokens").alias("have"))
    if given is None:
        wish = F.pow(F.col("have"), F.lit(TEMPER[dim]))
    else:
        wish = F.lit(0.0)
        for value, share in given.items():
            wish = F.when(F.col(dim) == F.lit(f"={value}"), F.lit(float(share))).otherwise(wish)
    sums = sums.withColumn("wish", wish)
    return sums.crossJoin(F.broadcast(sums.agg(F.sum("wish").alias("all_wish"), F.sum("have").alias("all_have")))).select(
        dim, (F.col("wish") / F.nullif("all_wish", F.lit(0.0)) * F.col("all_have") * budget).alias("want"))


def _with_drawn(cells: DataFrame, dim: str, few: bool) -> DataFrame:
    """Add ``drawn``, the weight of all cells with the same ``dim``; a short table stays in its one task."""
    if few:
        return cells.withColumn("drawn", F.sum("weight").over(Window.partitionBy(dim)))
    return cells.join(cells.groupBy(dim).agg(F.sum("weight").alias("drawn")), dim)


def rake(cells: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, budget: float = BUDGET,
         few: bool = True, tolerance: float = 1e-3, rounds: int = 25) -> DataFrame:
    """Add ``weight``, the tokens to draw from each cell, never more than the cell has, and ``missed``.

    Rounds end once no cell's chance moves by more than ``tolerance``.  Targets that no
    weighting can meet, such as a language that a source lacks, may never settle; after
    ``rounds`` rounds the last weights stand.  ``missed`` tells how far they are off: the
    largest difference, among the cell's source, language and topic, between the tokens drawn
    and the tokens wanted, as a share of those wanted.
    """
    for dim in DIMENSIONS:
        wanted = _targets(cells, dim, (targets or {}).get(dim), budget)
        cells = cells.join(wanted.withColumnRenamed("want", f"want_{dim}"), dim)
    cells = cells.withColumn("weight", F.col("tokens") * F.lit(budget)).checkpoint()
    for _ in range(rounds):
        moved = (cells.coalesce(1) if few else cells).withColumn("before", F.col("weight"))
        for dim in DIMENSIONS:
            scaled = F.col("weight") * F.coalesce(F.col(f"want_{dim}") / F.nullif("drawn", F.lit(0.0)), F.lit(0.0))
            moved = _with_drawn(moved, dim, few).withColumn("weight", F.least(scaled, F.col("tokens").cast("double"))).drop("drawn")
        moved = moved.checkpoint()
        shift = moved.agg(F.max(F.abs(F.col("weight") - F.col("before")) / F.col("tokens"))).first()[0]
        cells = moved.drop("before")
        if shift is None or shift <= tolerance:
            break
    off = []
    for dim in DIMENSIONS:
        cells = _with_drawn(cells, dim, few).withColumnRenamed("drawn", f"drawn_{dim}")
        off.append(F.coalesce(F.abs(F.col(f"drawn_{dim}") / F.nullif(f"want_{dim}", F.lit(0.0)) - 1), F.lit(0.0)))
    return cells.withColumn("missed", F.greatest(*off))


def mix(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, budget: float = BUDGET,
        seed: int = 17) -> DataFrame:
    """doc (the row), topic, n_tokens, probability, missed and sampled for every row of ``docs``.

    ``targets`` gives shares by dimension and value, as ``{"lang": {"en": 0.5, "de": 0.5}}``.
    The draw depends on doc_id and ``seed`` alone, so a repeated task draws the same rows and
    rows with equal ids are drawn together.  Null sources and languages form groups of their
    own.  A text without words has no tokens to weigh and is drawn at the rate ``budget``.
    ``missed`` is the share by which the targets of the document's cell could not be met.
    """
    measured = _measured(docs)
    cells = measured.groupBy("cell").agg(F.sum("n_tokens").alias("tokens")).where("tokens > 0").select("cell.*", "tokens").checkpoint()
    few = cells.count() <= FEW_CELLS
    chances = rake(cells, targets, budget, few).select(F.struct(*DIMENSIONS).alias("cell"), (F.col("weight") / F.col("tokens")).alias("chance"), "missed")
    if few:
        joined = measured.join(F.broadcast(chances), "cell", "left")
    else:  # a cell may hold a third of all rows: deal it out over copies of its chance
        salted = chances.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        joined = measured.withColumn("salt", F.pmod(F.xxhash64("doc.doc_id"), F.lit(SALTS)).cast("int")).join(salted, ["cell", "salt"], "left")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc.doc_id")), 11) / F.lit(float(1 << 53))
    chance = F.when(F.col("n_tokens") == 0, F.lit(budget)).otherwise(F.col("chance"))
    return joined.select("doc", F.substring("cell.topic", 2, 1 << 30).alias("topic"), "n_tokens", chance.alias("probability"), "missed", (draw < chance).alias("sampled"))


def run_corpus_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its chance in the mixed corpus and whether it was drawn."""
    mixed = mix(read_input(spark, tables_dir, "documents"))
    return mixed.select("doc.doc_id", "doc.source", "doc.lang", "topic", "n_tokens", "probability", "missed", "sampled")


def draw_mix(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` drawn for the mixed corpus, all columns kept."""
    return mix(docs).where("sampled").select("doc.*")
