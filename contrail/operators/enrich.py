"""Enrich a fact table from a lookup by one equi-join key, with an explicit join strategy.

``strategy='broadcast'`` ships the lookup to every task and never moves the fact rows; it is
only used after the lookup has been measured against a row and byte budget, and falls back to
the shuffle strategy beyond it. ``strategy='shuffle'`` hash-partitions both sides by the key
and sort-merges them. Because a few keys may hold a large share of the facts (one carrier can
fly a third of all legs), the shuffle strategy splits hot keys into sub-keys: it first counts
rows per key (one aggregate over the key column alone), and every key holding more than a fair
partition's share gets about ``share * partitions`` sub-keys. Each of its fact rows takes a
sub-key from a hash of the row's own content (deterministic, so a retried task sends every row
to the same place) and only that key's lookup rows are repeated once per sub-key. At most
``partitions`` keys can be hot, so the list of hot keys is small by construction.

Whole fact rows are wide, so facts that come straight from files are shuffled in compressed blocks
of rows with the same key, as long as there are few keys. The join is the same, with a block in
place of each of its rows.

Equality is plain SQL equality: null matches nothing, text is case- and space-sensitive, and a
lookup key listed twice multiplies its facts.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from contrail.sources.packed import can_pack, packed_by_key, unpacked_with

log = logging.getLogger(__name__)

JOIN_TYPES = ("inner", "left")
STRATEGIES = ("broadcast", "shuffle")

# Largest lookup that is shipped whole to every task.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 256 * 1024 * 1024

# With more keys than this, blocks of one key would be too small to compress well.
MAX_PACKED_KEYS = 500

_SALT = "__contrail_salt"


@dataclass(frozen=True)
class LookupSize:
    rows: int
    text_bytes: int
    within_budget: bool


def measure_lookup(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                   max_bytes: int = MAX_BROADCAST_BYTES) -> LookupSize:
    """Count the lookup's rows and value bytes, reading at most ``max_rows + 1`` rows.

    One small job: the limit stops the scan as soon as the budget is exceeded, so measuring
    a table that turns out to be large costs no more than reading the budget's worth of rows.
    """
    widths = [F.coalesce(F.octet_length(F.col(f.name).cast("string")), F.lit(0))
              for f in lookup.schema.fields]
    row_bytes = sum(widths, F.lit(0)) if widths else F.lit(0)
    row = lookup.limit(max_rows + 1).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(row_bytes), F.lit(0)).alias("bytes")
    ).first()
    rows, size = int(row["rows"]), int(row["bytes"])
    return LookupSize(rows, size, rows <= max_rows and size <= max_bytes)


def enrich(fact: DataFrame, lookup: DataFrame, fact_key: str, lookup_key: str, *,
           how: str = "inner", strategy: str = "broadcast", rename: dict[str, str] | None = None,
           salt: int | str = "auto", max_broadcast_rows: int = MAX_BROADCAST_ROWS,
           max_broadcast_bytes: int = MAX_BROADCAST_BYTES, as_read: bool = False) -> DataFrame:
    """Join ``fact`` to ``lookup`` on ``fact_key = lookup_key`` and drop the lookup's key.

    The result has every fact column in order, then the lookup's other columns, renamed by
    ``rename`` (each source column must exist). ``how`` is 'inner' or 'left'; ``strategy`` is
    'broadcast' or 'shuffle'. Other join types are refused: Spark ignores a broadcast hint on
    the side a full or right join must preserve. ``salt`` applies to the shuffle strategy:
    'auto' splits only hot keys (see the module notes), an integer ``n`` splits every key into
    ``n`` sub-keys, and 1 turns splitting off. ``as_read`` says that the facts come straight from
    files, in the same order each time, and that all their columns are needed; with 'auto', a
    shuffle may then move them in compressed blocks.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"how must be one of {JOIN_TYPES}, not {how!r}")
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {STRATEGIES}, not {strategy!r}")
    if salt != "auto" and (not isinstance(salt, int) or salt < 1):
        raise ValueError("salt must be 'auto' or a positive integer")
    rename = dict(rename or {})
    missing = [c for c in rename if c not in lookup.columns]
    if missing:
        raise ValueError(f"columns to rename are not in the lookup: {missing}")
    clash = [c for c in lookup.columns if c != lookup_key and c in fact.columns]
    if clash:
        raise ValueError(f"lookup columns also present in the fact table: {clash}")

    if strategy == "broadcast":
        size = measure_lookup(lookup, max_broadcast_rows, max_broadcast_bytes)
        if not size.within_budget:
            log.warning("lookup of %d rows / %d bytes exceeds the broadcast budget; "
                        "joining by shuffle instead", size.rows, size.text_bytes)
            strategy = "shuffle"

    if strategy == "broadcast":
        side = F.broadcast(lookup)
        joined = fact.join(side, fact[fact_key] == side[lookup_key], how).drop(side[lookup_key])
    else:
        few_keys = False
        if salt == "auto":
            # A stream cannot be counted ahead of the join; its micro-batches are joined unsplit.
            splits, few_keys = ({}, False) if fact.isStreaming else _measure_keys(fact, fact_key)
        else:
            splits = {} if salt == 1 else None
        if as_read and few_keys and can_pack(fact.schema) and can_pack(lookup.schema):
            joined = _packed_merge_join(fact, lookup, fact_key, lookup_key, how, splits)
        else:
            joined = _salted_merge_join(fact, lookup, fact_key, lookup_key, how, splits,
                                        salt if isinstance(salt, int) else 1)

    out_cols = fact.columns + [rename.get(c, c) for c in lookup.columns if c != lookup_key]
    return joined.withColumnsRenamed(rename).select(*out_cols)


def hot_key_splits(fact: DataFrame, key: str, partitions: int | None = None) -> dict:
    """Sub-key counts for the keys that hold more than one partition's fair share of rows.

    One job: rows per key are counted with partial aggregation while the total is observed,
    and only the largest keys come back to the driver. At most ``partitions`` keys can exceed
    ``1 / partitions`` of the rows, so every hot key is among them. A key with share
    ``s`` of all rows gets ``ceil(s * partitions)`` sub-keys.
    """
    return _measure_keys(fact, key, partitions)[0]


def _measure_keys(fact: DataFrame, key: str, partitions: int | None = None) -> tuple[dict, bool]:
    """The sub-key counts of ``hot_key_splits``, and whether there are few enough keys for blocks."""
    n = partitions or _shuffle_partitions(fact)
    total_obs = Observation("hot_keys_total")
    counted = fact.select(key).observe(total_obs, F.count(F.lit(1)).alias("rows"))
    largest = (counted.filter(F.col(key).isNotNull())
               .groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
               .orderBy(F.desc("rows")).limit(max(n, MAX_PACKED_KEYS + 1)).collect())
    fair = int(total_obs.get["rows"]) / n
    splits = {r[key]: min(n, int(-(-r["rows"] // fair))) for r in largest if r["rows"] > fair}
    return splits, len(largest) <= MAX_PACKED_KEYS


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _buckets(splits: dict, key: str) -> Column:
    """The number of sub-keys of each ``key``."""
    if not splits:
        return F.lit(1)
    table = F.create_map(*[x for k, v in splits.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(table, F.col(key)), F.lit(1))


def _salted(lookup: DataFrame, buckets: Column) -> DataFrame:
    """The lookup with each row once per sub-key, to be merged by sorting."""
    salts = F.sequence(F.lit(0), (buckets - 1).cast("int"))
    return lookup.withColumn(_SALT, F.explode(salts)).hint("merge")


def _packed_merge_join(fact: DataFrame, lookup: DataFrame, fact_key: str, lookup_key: str,
                       how: str, splits: dict) -> DataFrame:
    blocks = packed_by_key(fact, fact_key, splits, 16 * _shuffle_partitions(fact))
    side = _salted(lookup, _buckets(splits, lookup_key))
    cond = (blocks["key"] == side[lookup_key]) & (blocks["part"] == side[_SALT])
    joined = blocks.join(side, cond, how).select(
        blocks["block"], *[side[c] for c in lookup.columns if c != lookup_key])
    return unpacked_with(joined, fact.schema)


def _salted_merge_join(fact: DataFrame, lookup: DataFrame, fact_key: str, lookup_key: str,
                       how: str, splits: dict | None, uniform: int) -> DataFrame:
    if splits is not None and not splits and how == "inner":
        side = lookup.hint("merge")
        return fact.join(side, fact[fact_key] == side[lookup_key], how).drop(side[lookup_key])
    if splits is None:
        buckets_fact = buckets_lookup = F.lit(uniform)
    else:
        buckets_fact, buckets_lookup = _buckets(splits, fact_key), _buckets(splits, lookup_key)
    # Null keys match nothing, so they spread over all partitions without copies of the lookup.
    # Sixteen sub-keys a partition even out how they hash.
    everywhere = 16 * _shuffle_partitions(fact)
    buckets_fact = F.when(F.col(fact_key).isNull(), everywhere).otherwise(buckets_fact)
    row_hash = F.xxhash64(*[F.col(c) for c in fact.columns])
    salted_fact = fact.withColumn(_SALT, F.pmod(row_hash, buckets_fact).cast("int"))
    side = _salted(lookup, buckets_lookup)
    cond = (salted_fact[fact_key] == side[lookup_key]) & (salted_fact[_SALT] == side[_SALT])
    return (salted_fact.join(side, cond, how)
            .drop(side[lookup_key]).drop(side[_SALT]).drop(salted_fact[_SALT]))


def small_side(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
               max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``lookup`` marked for broadcast when it fits the budget, else unchanged (shuffle join)."""
    if measure_lookup(lookup, max_rows, max_bytes).within_budget:
        return F.broadcast(lookup)
    log.warning("lookup exceeds the broadcast budget; it will be joined by shuffle")
    return lookup
