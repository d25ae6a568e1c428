"""Telling people apart whose names are equal.

The site numbers every person, and records carry that number in their link. The
warehouse knows players by an id of its own and a name. A person is matched to a
known player only if neither has another candidate, so two players of one name are
never merged on a guess.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantel.operators.warehouse import fresh_id


def person_of(link: Column) -> Column:
    """The site's number of the person a link leads to, or the whole link if it has none."""
    number = F.regexp_extract(link, r"/spieler/([0-9]+)", 1)
    return F.when(number != "", number).otherwise(link)


def _only(value: str) -> list[Column]:
    """The least and greatest ``value`` of a group: equal if there is only one. Groups
    are compared by these two, so a name that many share is never paired with itself."""
    return [F.min(value).alias(f"least_{value}"), F.max(value).alias(f"greatest_{value}")]


def _only_of(value: str) -> list[Column]:
    """As :func:`_only`, over groups that were already summed up."""
    return [F.min(f"least_{value}").alias(f"least_{value}"), F.max(f"greatest_{value}").alias(f"greatest_{value}")]


def _single(value: str) -> Column:
    return F.when(F.col(f"least_{value}") == F.col(f"greatest_{value}"), F.col(f"least_{value}"))


def identity_map(records: DataFrame, known: DataFrame, facts: DataFrame, clubs: DataFrame) -> DataFrame:
    """One row per person in ``records`` (link, name, club, batch_id): person, name
    (that of their last batch; ties: the smallest), known_player_id and player_id.

    Among the known players of exactly the same name, those with a fact row at a club
    that the person's records name count first: if the person has one such player and
    is that player's only such person, they are the same. Otherwise they are if nobody
    else has the name on either side. Everyone else is new and gets an id made from
    their person number. Names and clubs compare exactly.
    """
    seen = records.select(person_of(F.col("link")).alias("person"), "name", "club", "batch_id")
    named = seen.groupBy("person").agg(F.min(F.struct((-F.col("batch_id")).alias("last"), "name"))["name"].alias("name"))
    at_clubs = seen.select("person", "club").distinct().join(named, "person")
    known_at = (facts.select("player_id", "club_id").distinct()
                .join(known.select("player_id", "name"), "player_id")
                .join(clubs.select(F.col("club_ord").alias("club_id"), "club"), "club_id")
                .select("player_id", "name", "club").distinct())

    place = ["name", "club"]
    players_there = known_at.groupBy(*place).agg(*_only("player_id"))
    persons_there = at_clubs.groupBy(*place).agg(*_only("person"))
    player_of = at_clubs.join(players_there, place).groupBy("person").agg(*_only_of("player_id")).select(
        "person", _single("player_id").alias("player_id"))
    person_of_player = known_at.join(persons_there, place).groupBy("player_id").agg(*_only_of("person")).select(
        "player_id", _single("person").alias("person"))
    by_club = player_of.join(person_of_player, ["person", "player_id"]).select(
        "person", F.col("player_id").alias("by_club"))

    by_name = (named.groupBy("name").agg(*_only("person"))
               .join(known.groupBy("name").agg(*_only("player_id")), "name")
               .select(_single("person").alias("person"), _single("player_id").alias("by_name"))
               .where("person is not null"))
    matched = (named.join(by_club, "person", "left").join(by_name, "person", "left")
               .withColumn("known_player_id", F.coalesce("by_club", "by_name")))
    return matched.select("person", "name", "known_player_id", F.coalesce(
        "known_player_id", fresh_id(F.concat(F.lit("person "), F.col("person")))).alias("player_id"))
