"""Exact copies, found by recipes of content-defined chunks, in SQL functions.

A text is cut where its own content says so, which gives copies the same chunks. Each chunk is
named by a hash, and the names of a text's chunks in their order are its recipe, a fiftieth of
its size. Recipes, not texts, are then shuffled and compared as whole lists.

Different recipes prove that texts differ. Equal ones prove equality once no two different
chunks share a name, so the chunks of texts with a common recipe are brought together, each
distinct one once from a task. Chunks that do share a name are numbered, the numbers join the
recipe, and the lists are compared again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamledger.llm.tables import ROW_KEYS, packed, unpacked, written

#: Up to 31 letters or digits and the character behind them: together, every character.
UNIT = r"(?s)[^\s\p{P}]{0,31}."
#: One in so many units ends a chunk. Units of up to three characters don't, so that rows of
#: blanks or signs stay together.
CHUNK_UNITS = 64
#: Row keys that are sent to every task; 16 bytes each. More of them are shuffled.
BROADCAST_ROWS = 500_000

RECIPE = ["_recipe", "_numbers"]


def chunks(text: Column) -> Column:
    """A text in chunks of about 400 characters; an empty one is a single empty chunk."""

    def between(units: Column, start: Column, end: Column) -> Column:
        return F.array_join(F.slice(units, start + 1, end - start), "")

    def cut(units: Column) -> Column:
        ends = F.transform(units, lambda unit, i: F.when((F.length(unit) > 3) & (F.pmod(F.xxhash64(unit), F.lit(CHUNK_UNITS)) == 0), i + 1))
        ends = F.array_distinct(F.array_append(F.array_compact(ends), F.size(units)))
        return _bound(ends, lambda at: F.transform(at, lambda end, i: between(units, F.when(i > 0, F.get(at, i - 1)).otherwise(0), end)))

    return _bound(F.regexp_extract_all(text, F.lit(UNIT), F.lit(0)), cut)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _grouped(found: DataFrame, id_col: str) -> DataFrame:
    """The rows with `_size` and `_keep` (id, row) of the texts that share their recipe; NULL
    for a recipe of one text."""
    newest = F.max(F.struct(F.col(f"_others.`{id_col}`").alias("id"), "_row"))
    groups = found.groupBy(*RECIPE).agg(F.count(F.lit(1)).alias("_size"), newest.alias("_keep")).where("_size > 1")
    # written first, so that a recipe with very many texts can be split over tasks in the join
    return written(found.join(written(groups, "common_recipes"), RECIPE, "left"), "grouped_recipes")


def _matching(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Rows with (`left_semi`) or without (`left_anti`) one of the written keys."""
    return rows.join(F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys, ROW_KEYS, how)


def _clash_numbers(texts: DataFrame, name: Callable[[Column], Column]) -> DataFrame | None:
    """For each text with a chunk whose name other chunks share: where such chunks stand and
    their numbers, one after the other. None if every name stands for one chunk."""
    parts = texts.select(*ROW_KEYS, F.posexplode(chunks(F.col("_text"))).alias("at", "chunk")).withColumn("name", name(F.col("chunk")))
    different = parts.select("name", "chunk").distinct()
    shared = written(different.groupBy("name").agg(F.count(F.lit(1)).alias("chunks")).where("chunks > 1").select("name"), "shared_names")
    if shared.isEmpty():
        return None
    numbers = different.join(shared, "name", "left_semi").withColumn("number", F.row_number().over(Window.partitionBy("name").orderBy("chunk")))
    pair = F.array(F.col("at").cast("long"), F.col("number").cast("long"))
    placed = parts.join(numbers, ["name", "chunk"]).select(*ROW_KEYS, pair.alias("pair")).distinct()
    return written(placed.groupBy(*ROW_KEYS).agg(F.flatten(F.array_sort(F.collect_list("pair"))).alias("_numbers")), "clash_numbers")


def _copies(rows: DataFrame, id_col: str, name: Callable[[Column], Column]) -> DataFrame:
    recipe = F.transform(chunks(F.col("_text")), lambda chunk: name(chunk))
    found = rows.select("_others", *ROW_KEYS, F.monotonically_increasing_id().alias("_row"), recipe.alias(RECIPE[0]), F.expr("cast(array() as array<long>)").alias(RECIPE[1]))
    grouped = _grouped(written(found, "recipes"), id_col)
    numbers = _clash_numbers(_matching(rows, grouped.where("_size > 1").select(*ROW_KEYS).distinct(), "left_semi"), name)
    if numbers is None:
        return grouped
    own = grouped.drop("_size", "_keep", "_numbers").join(numbers, ROW_KEYS, "left")
    return _grouped(own.withColumn("_numbers", F.coalesce("_numbers", F.expr("cast(array() as array<long>)"))), id_col)


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", name: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Group rows with the same text and say which row of each group stays.

    Returns the columns of `docs` but the text, with `keep_id` (the greatest id of the group),
    `group_size` and `kept`, true for one row of each group. Texts are equal if all their
    characters are. `name` gives the BIGINT by which chunks are told apart; the result does not
    depend on it.

    A NULL text is an empty one. A NULL id is less than any other; of rows with equal ids and
    texts one stays. Columns of `docs` with the new names are replaced; an empty table gives an
    empty result.
    """
    found = _copies(_rows(docs, id_col, text_col), id_col, name)
    found = found.select(
        "_others",
        F.when(F.col("_size").isNull(), F.col(f"_others.`{id_col}`")).otherwise(F.col("_keep.id")).alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("_keep._row") == F.col("_row"), F.lit(True)).alias("kept"),
    )
    return unpacked(found, docs.drop(text_col), "", ["keep_id", "group_size", "kept"])


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` without the rows that `mark_copies` does not keep. Only the keys of these rows
    are looked up; texts that stay are not shuffled as long as the keys are few."""
    found = _copies(_rows(docs, id_col, text_col), id_col, F.xxhash64)
    apart = F.coalesce(F.col("_keep._row") == F.col("_row"), F.lit(True))
    keys = found.groupBy(*ROW_KEYS).agg(F.count(F.lit(1)).alias("rows"), F.max(apart).alias("kept"))
    dropped = written(keys.where("not kept or rows > 1"), "dropped_copies")
    whole = packed(docs, id_col, text_col).withColumn(ROW_KEYS[1], F.xxhash64(F.coalesce("_text", F.lit(""))))
    left = _matching(whole, dropped.select(*ROW_KEYS), "left_anti")
    again = _matching(whole, dropped.where("kept").select(*ROW_KEYS), "left_semi").dropDuplicates(ROW_KEYS)  # rows equal in id and text
    return unpacked(left.unionByName(again), docs, text_col)


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return packed(docs.withColumn(text_col, F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))), id_col, text_col)
