"""Publishing the current catalogue: merged, typed and checked, or as a star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.catalogue import LIST_SPECS, RAW_COLUMNS, ListSpec
from reelhouse.functions.lists import parse_list
from reelhouse.operators.quality import enforce, range_violation, rule_table, status_violation
from reelhouse.plans.layers import typed_rows
from reelhouse.session import stored
from reelhouse.sources.versions import VersionedTables


def typed_catalogue(current: DataFrame) -> DataFrame:
    """The typed columns of a merged catalogue, one row per film."""
    return typed_rows(current.select(*(F.col(c).cast("string").alias(c) for c in RAW_COLUMNS)))


def publish_clean_catalogue(tables: VersionedTables, current: DataFrame, set_aside: DataFrame) -> None:
    """Publish ``catalogue`` and ``quarantine`` from the current version of each film.

    A film whose status or vote average breaks its rule goes to the quarantine, with the rules that it breaks.
    All four rules must then hold for the rest; else ``QualityGateError`` is raised and what was published before stays.
    """
    reasons = F.array(F.when(status_violation(), F.lit("matches_any")), F.when(range_violation(), F.lit("between")))
    judged = stored(typed_catalogue(current).withColumn("failed_rules", F.filter(reasons, lambda r: r.isNotNull())), "judged-films")
    tables.publish(
        {
            "set_aside": set_aside,
            "quarantine": judged.where(F.size("failed_rules") > 0),
            "catalogue": judged.where(F.size("failed_rules") == 0).drop("failed_rules"),
        },
        check=lambda read: enforce(rule_table(read("catalogue"))),
    )


def film_members(films: DataFrame) -> DataFrame:
    """(dimension, film_id, member_id, member_name): the elements of all four lists, each once per film."""

    def members(spec: ListSpec) -> Column:
        return F.transform(
            parse_list(spec), lambda e: F.struct(e[spec.id_key].cast("string").alias("member_id"), e["name"].alias("member_name"))
        )

    lists = F.array(*(F.struct(F.lit(spec.column).alias("dimension"), members(spec).alias("members")) for spec in LIST_SPECS))
    found = films.select(F.col("id").alias("film_id"), F.inline(lists))
    return found.select("dimension", "film_id", F.inline("members")).distinct()


def dimension_members(members: DataFrame) -> DataFrame:
    """(dimension, member_id, member_name): one name per member, the one on most films and then the first."""
    names = members.groupBy("dimension", "member_id", "member_name").agg(F.count(F.lit(1)).alias("films"))
    chosen = F.min(F.struct(F.col("member_name").isNull(), -F.col("films"), F.col("member_name").alias("name")))
    return names.groupBy("dimension", "member_id").agg(chosen["name"].alias("member_name"))


def publish_star_schema(tables: VersionedTables, current: DataFrame) -> DataFrame:
    """Publish ``films``, and for each list its members (``dim_...``) and its links to films (``link_...``).

    All tables are replaced together, so every link finds its film and its member.  List elements without an id
    go to ``without_id``.  Returns all links with their members' names.
    """
    found = stored(film_members(current), "film-members")
    known = found.where("member_id IS NOT NULL")
    members = stored(dimension_members(known), "members")
    links = known.select("dimension", "film_id", "member_id").distinct()
    written = {"films": typed_catalogue(current), "without_id": found.where("member_id IS NULL")}
    for spec in LIST_SPECS:
        own = F.col("dimension") == spec.column
        written[f"dim_{spec.column}"] = members.where(own).drop("dimension")
        written[f"link_{spec.column}"] = links.where(own).drop("dimension")
    tables.publish(written)
    return links.join(members, ["dimension", "member_id"]).select("dimension", "film_id", "member_id", "member_name")
