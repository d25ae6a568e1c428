"""Keyed merges expressed as joins that return the next table snapshot.

Parquet tables cannot be updated in place, so every merge reads the current
snapshot and the incoming rows and produces the whole next snapshot, which
the caller writes to a new folder (never over the folder being read).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OVERWRITE = "overwrite"          # incoming value wins, NULL included
KEEP_UNLESS_POSITIVE = "keep"    # stored value kept when incoming is 0 or NULL
TARGET_ONLY = "target_only"      # never written by the merge (metrics, predictions)

_T, _S = "__t", "__s"


def _merged_value(name: str, policy: str, in_t: bool, in_s: bool) -> Column:
    t_col, s_col = F.col(f"{_T}.{name}"), F.col(f"{_S}.{name}")
    s_present, t_present = F.col("__s_present"), F.col("__t_present")
    if policy == TARGET_ONLY or not in_s:
        return t_col if in_t else F.lit(None)
    if not in_t:
        return F.when(s_present, s_col)
    if policy == KEEP_UNLESS_POSITIVE:
        kept = F.when(F.coalesce(s_col, F.lit(0)) == 0, t_col).otherwise(s_col)
        return F.when(s_present & t_present, kept).when(s_present, s_col).otherwise(t_col)
    return F.when(s_present, s_col).otherwise(t_col)


def upsert(target: DataFrame, source: DataFrame, key: list[str],
           policies: Mapping[str, str] | None = None,
           flags: bool = False) -> DataFrame:
    """Insert-or-update ``source`` into ``target`` on ``key``.

    Every non-key column follows its policy (default :data:`OVERWRITE`).
    Columns only in ``target`` pass through (NULL for inserted rows);
    columns only in ``source`` are added. ``source`` keys must be unique.
    With ``flags`` the result carries ``__inserted`` and ``__updated``.
    """
    policies = dict(policies or {})
    t = target.withColumn("__t_present", F.lit(True))
    s = source.withColumn("__s_present", F.lit(True))
    joined = t.alias(_T).join(s.alias(_S), key, "full_outer")
    joined = joined.withColumns({
        "__t_present": F.coalesce(F.col("__t_present"), F.lit(False)),
        "__s_present": F.coalesce(F.col("__s_present"), F.lit(False)),
    })
    names = list(target.columns) + [c for c in source.columns if c not in target.columns]
    out = []
    for name in names:
        if name in key:
            out.append(F.col(name))
            continue
        out.append(_merged_value(name, policies.get(name, OVERWRITE),
                                 name in target.columns, name in source.columns).alias(name))
    if flags:
        out.append((~F.col("__t_present")).alias("__inserted"))
        out.append((F.col("__t_present") & F.col("__s_present")).alias("__updated"))
    return joined.select(*out)
