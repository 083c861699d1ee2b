"""Films with similar keywords, and keywords that go together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.catalogue import KEYWORDS
from reelhouse.functions.lists import element_names, parse_list
from reelhouse.session import stored


def film_keywords(typed: DataFrame) -> DataFrame:
    """Distinct (id, keyword) over all rows of each film."""
    names = typed.where("id IS NOT NULL").select("id", F.explode(element_names(parse_list(KEYWORDS))).alias("keyword"))
    return names.distinct()


def _largest(values: np.ndarray, most: int) -> np.ndarray:
    """Where the ``most`` largest values of each row stand, the leftmost first if equal."""
    if len(values) < 50:
        return np.argsort(-values, axis=1, kind="stable")[:, :most]
    left, found = values.copy(), np.empty((len(values), most), dtype=np.int64)
    for i in range(most):  # much faster than sorting long rows
        found[:, i] = left.argmax(axis=1)
        left[np.arange(len(left)), found[:, i]] = -np.inf
    return found


def _nearest_in_groups(shared: int, most: int):
    """Compares all sets of keywords within each group, and keeps the ``most`` nearest of each set.

    Rows are sorted by group and kind.  The sets of a group share ``shared`` keywords, and ``rest`` holds those that follow.
    """

    def compare(rows: pa.Table, last: bool) -> tuple[pa.RecordBatch, pa.Table]:
        parent, word, kind, size = (rows[name].to_numpy() for name in ("parent", "word", "kind", "size"))
        starts = np.flatnonzero(np.append(True, (parent[1:] != parent[:-1]) | (word[1:] != word[:-1])))
        # The last group may go on in the next batch.
        ends = np.append(starts[1:], len(kind)) if last else starts[1:]
        rest = rows["rest"].combine_chunks()
        owner = np.repeat(np.arange(len(kind)), pc.list_value_length(rest).to_numpy())
        values, group = rest.flatten().to_numpy(), np.searchsorted(starts, owner, side="right") - 1
        order = np.lexsort((values, group))
        new = np.append(True, (values[order][1:] != values[order][:-1]) | (group[order][1:] != group[order][:-1]))[: len(order)]
        column = np.empty(len(order), dtype=np.int64)
        column[order] = np.cumsum(new)
        edges = np.searchsorted(owner, np.append(starts, len(kind)))
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for first, end, a, b in zip(starts.tolist(), ends.tolist(), edges.tolist(), edges[1:].tolist()):
            if end - first < 2:
                continue
            common = np.full((end - first, end - first), float(shared))
            if a < b:
                own = column[a:b] - column[a:b].min()
                holds = np.zeros((end - first, own.max() + 1), dtype=np.float32)
                holds[owner[a:b] - first, own] = 1
                common += holds @ holds.T
            sizes = size[first:end]
            similarity = common / (sizes[:, None] + sizes - common)
            np.fill_diagonal(similarity, -1)
            nearest = _largest(similarity, min(most, end - first - 1))
            found.append((
                np.repeat(kind[first:end], nearest.shape[1]), kind[first:end][nearest].ravel(),
                np.take_along_axis(similarity, nearest, axis=1).ravel(),
            ))
        columns = [pa.array(np.concatenate(parts)) for parts in zip(*found)]
        return pa.RecordBatch.from_arrays(columns, ["kind", "other", "similarity"]), rows.slice(len(kind) if last else starts[-1])

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if batch.num_rows:
                rows = pa.Table.from_batches([batch])
                found, held = compare(rows if held is None else pa.concat_tables([held, rows]), last=False)
                yield found
        if held is not None:
            yield compare(held, last=True)[0]

    return nearest


def _nearest(found: DataFrame, most: int) -> DataFrame:
    """The ``most`` nearest others of each kind, each with the largest value found for it."""
    order = Window.partitionBy("kind").orderBy(F.desc("similarity"), "other")
    found = found.groupBy("kind", "other").agg(F.max("similarity").alias("similarity"))
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).drop("place")


def similar_films(typed: DataFrame, k: int = 5, frequent: int = 1000) -> DataFrame:
    """(id, rank, other_id, similarity): each film's ``k`` others of most similar keyword sets, ties to smaller ids.

    Films with equal sets are one kind, of which the ``k + 1`` smallest ids are enough: any others come later in the
    order.  Kinds are grouped by a keyword that they share.  Those in a group of up to ``frequent`` kinds are compared one
    by one.  A larger group is divided by a second shared keyword, then by a third, and so on, always a more frequent
    one than those before, so the groups soon are small.  Kinds that share no more than a large group's keywords
    are the more similar the smaller they are, so the group's ``k + 1`` smallest kinds are enough for them.  A pair
    found in several groups counts with its largest value, which is the true one.
    """
    most = k + 1
    pairs = stored(film_keywords(typed), "film-keywords")
    words = stored(pairs.groupBy("keyword").agg(F.count(F.lit(1)).alias("films")).withColumn("word", F.monotonically_increasing_id()), "film-keywords")
    in_order = F.array_sort(F.collect_list(F.struct("films", "word")))["word"]
    films = stored(pairs.join(words, "keyword").groupBy("id").agg(in_order.alias("words")), "film-keywords")
    smallest = films.withColumn("place", F.row_number().over(Window.partitionBy("words").orderBy("id"))).where(F.col("place") <= most)
    kinds = stored(smallest.groupBy("words").agg(F.min("id").alias("kind"), F.collect_list("id").alias("ids")), "film-kinds")

    group = ["parent", "word"]
    large = kinds.select("kind", F.size("words").alias("size"), F.lit(0).cast("long").alias("number"), F.col("words").alias("rest"))
    found = kinds.select("kind", F.col("kind").alias("other"), F.lit(1.0).alias("similarity"))
    shared = 0
    while not large.isEmpty():
        shared += 1
        rows = large.select("kind", "size", F.col("number").alias("parent"), "rest", F.posexplode("rest").alias("at", "word"))
        rows = rows.withColumn("rest", F.expr("slice(rest, at + 2, size(rest))")).drop("at")
        often = rows.groupBy(group).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > frequent).select(*group, F.monotonically_increasing_id().alias("number"))
        rows = stored(rows.join(stored(often, "film-groups"), group, "left"), "film-groups")
        small = rows.where("number IS NULL").select(*group, "kind", "size", "rest").repartition(*group).sortWithinPartitions(*group, "kind")
        near = small.mapInArrow(_nearest_in_groups(shared, most), "kind long, other long, similarity double")

        large = rows.where("number IS NOT NULL").select("kind", "size", "number", "rest")
        by_size = Window.partitionBy("number").orderBy("size", "kind")
        first = large.select("number", "size", "kind").withColumn("place", F.row_number().over(by_size)).where(F.col("place") <= most)
        first = first.groupBy("number").agg(F.collect_list(F.struct(F.col("kind").alias("other"), F.col("size").alias("other_size"))).alias("others"))
        by_group = large.join(first, "number").select("kind", "size", F.inline("others")).where("kind <> other")
        by_group = by_group.select("kind", "other", (F.lit(shared) / (F.col("size") + F.col("other_size") - shared)).alias("similarity"))
        found = found.unionByName(stored(_nearest(near.unionByName(by_group), most), "film-pairs"))

    others = _nearest(found, most).join(kinds.select(F.col("kind").alias("other"), "ids"), "other")
    others = _nearest(others.select("kind", "similarity", F.explode("ids").alias("other")), most)
    others = others.groupBy("kind").agg(F.collect_list(F.struct(F.col("other").alias("other_id"), "similarity")).alias("others"))
    every = films.join(kinds.select("words", "kind").join(others, "kind"), "words").select("id", F.inline("others")).where("id <> other_id")
    order = Window.partitionBy("id").orderBy(F.desc("similarity"), "other_id")
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("id", "rank", "other_id", "similarity")


def keyword_associations(typed: DataFrame, percent: int = 1) -> DataFrame:
    """(antecedent, consequent, films, confidence, lift) for every group of keywords on ``percent`` of the films.

    Only films with a keyword count.  Each group of two or more gives a row for each member, as the consequent of the
    others.  Keywords that are too rare on their own are dropped first, so a film with very many
    of them costs no more than its frequent ones.
    """
    pairs = stored(film_keywords(typed), "film-keywords")
    n = pairs.select("id").distinct().count()
    least = max(1, -(-n * percent // 100))
    singles = stored(pairs.groupBy("keyword").agg(F.count(F.lit(1)).alias("films")).where(F.col("films") >= least), "film-keywords")
    baskets = pairs.join(singles.select("keyword"), "keyword").groupBy("id").agg(F.collect_list("keyword").alias("items"))
    n_baskets = max(1, baskets.count())
    # The miner rounds its share of the rows up to a number of rows; half a row less makes that exact.
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / n_baskets)).fit(baskets)
    groups = stored(model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("films")), "keyword-groups")
    rules = groups.where(F.size("items") > 1).select("items", "films", F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    return (
        rules.join(groups.select(F.col("items").alias("antecedent"), F.col("films").alias("before")), "antecedent")
        .join(singles.select(F.col("keyword").alias("consequent"), F.col("films").alias("alone")), "consequent")
        .select(
            "antecedent", "consequent", "films",
            (F.col("films") / F.col("before")).alias("confidence"),
            (F.col("films") / F.col("before") / (F.col("alone") / F.lit(n))).alias("lift"),
        )
    )
