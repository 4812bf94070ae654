"""Fit a hierarchical Pitman-Yor language model (Teh, 2006) with distributed Gibbs sampling.

In the Chinese restaurant process representation, each context word has a restaurant whose customers
are the words that follow it. Each table is in turn a customer of the shared root restaurant, which
backs off to a uniform distribution over the vocabulary plus one unknown token.

Contexts are sharded (see ``bigrams``). In each sweep, every shard resamples its table assignments
given the previous sweep's totals, then sends its table counts to each word's *home shard*. The home
shard aggregates them, resamples the word in the root restaurant and returns the totals. Singleton
bigrams always have exactly one table, so they are aggregated once and excluded from resampling.

The model is not pruned, and no process holds the full vocabulary. Random numbers are derived from
word hashes, so the result is deterministic across shardings and task retries.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, zeroifnull
from pyspark.sql.group import GroupedData

from rollcall.llm import lm_shards
from rollcall.llm.bigrams import BLOCK_SETTINGS, Sharding
from rollcall.llm.lm_scoring import MODEL_SCHEMA, LanguageModel
from rollcall.llm.lm_shards import (
    LOCAL_TOTALS_ROW,
    SEATING_ROW,
    BigramCounts,
    RootState,
    Sampler,
    Totals,
)
from rollcall.llm.seating import PitmanYor
from rollcall.llm.text import encode_utf8
from rollcall.session import with_settings
from rollcall.storage.workspace import materialize, release

CONTEXT_PRIOR = PitmanYor(discount=0.85, concentration=20.0)
ROOT_PRIOR = PitmanYor(discount=0.7, concentration=100.0)


class _Sample(NamedTuple):
    state: DataFrame
    root: RootState | None


def fit_language_model(
    documents: DataFrame,
    burn_in: int = 3,
    n_samples: int = 3,
    context_prior: PitmanYor = CONTEXT_PRIOR,
    root_prior: PitmanYor = ROOT_PRIOR,
    seed: int = 0,
    text_column: str = "text",
    shard_bytes: int = 8 << 20,
) -> LanguageModel:
    """Fit the model, averaging the predictions of ``n_samples`` sweeps after ``burn_in``.

    Null or blank text counts as a single end token, and rows are not deduplicated. A model fitted
    on empty input assigns probability 1 to every token. ``shard_bytes`` is the text size per task.
    """
    if burn_in < 0 or n_samples < 1:
        raise ValueError(
            "burn_in must not be negative, and n_samples must be at least 1"
        )
    spark = documents.sparkSession
    texts = documents.select(encode_utf8(text_column).alias("text"))
    with with_settings(spark, BLOCK_SETTINGS):
        sampler = Sampler(
            Sharding.plan(texts, shard_bytes), context_prior, root_prior, seed
        )
        counts = _count_bigrams(sampler, texts)
        singletons, repeated = _split_singletons(sampler, counts)
        samples = [
            _Sample(spark.createDataFrame([], lm_shards.STATE_SCHEMA).limit(0), None)
        ]
        for _ in range(1 + burn_in + n_samples):
            samples.append(_run_sweep(sampler, singletons, repeated, samples[-1]))
            if len(samples) > n_samples:
                release(samples.pop(0).state)
        release(repeated)
        model = _average_samples(sampler, counts, singletons, samples)
    release(counts, singletons, *(sample.state for sample in samples))
    return model


def _count_bigrams(sampler: Sampler, texts: DataFrame) -> DataFrame:
    """Return one ``BigramCounts`` row per shard, including empty shards."""

    def merge_shard(
        key: tuple[pa.Scalar, ...], blocks: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield sampler.merge_blocks(key[0], blocks)

    shard_ids = texts.sparkSession.range(sampler.sharding.n_shards, numPartitions=1)
    blocks = texts.mapInArrow(sampler.count_chunks, lm_shards.BLOCK_SCHEMA)
    shards = _group_by_shard(
        sampler, blocks.union(shard_ids.selectExpr("int(id)", *["X''"] * 3))
    )
    return materialize(
        shards.applyInArrow(merge_shard, lm_shards.COUNTS_SCHEMA), "zstd"
    )


def _split_singletons(
    sampler: Sampler, counts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return singleton bigram totals per home shard and repeated bigram counts per shard."""
    reports = _map_rows(counts, sampler.report_singles, lm_shards.REPORT_SCHEMA)
    singletons = _group_by_shard(sampler, reports).applyInArrow(
        lambda group: sampler.add_singles(group), lm_shards.REPORT_SCHEMA
    )
    repeated = _map_rows(
        counts,
        lambda row: BigramCounts.read(row).repeated().as_row(row["shard"][0]),
        lm_shards.COUNTS_SCHEMA,
    )
    return materialize(singletons, "zstd"), materialize(repeated, "zstd")


def _run_sweep(
    sampler: Sampler, singletons: DataFrame, repeated: DataFrame, previous: _Sample
) -> _Sample:
    root = previous.root
    reports = (
        _group_by_shard(sampler, repeated)
        .cogroup(
            _group_by_shard(
                sampler, previous.state.filter(col("partner") != LOCAL_TOTALS_ROW)
            )
        )
        .applyInArrow(
            lambda row, state: sampler.reseat_contexts(row, state, root),
            lm_shards.REPORT_SCHEMA,
        )
    )
    responses = _group_by_shard(sampler, reports.union(singletons)).applyInArrow(
        lambda group: sampler.reseat_root(group, root), lm_shards.STATE_SCHEMA
    )
    state = materialize(responses, "zstd")
    sum_exprs = (
        zeroifnull(F.sum(get("sums", i))) for i in range(1 + len(Totals._fields))
    )
    [(n_types, *sums)] = state.agg(*sum_exprs).collect()
    return _Sample(
        state, RootState(root.sweep + 1 if root else 0, n_types, Totals(*sums))
    )


def _average_samples(
    sampler: Sampler, counts: DataFrame, singletons: DataFrame, samples: list[_Sample]
) -> LanguageModel:
    roots = [sample.root for sample in samples]
    partner = col("partner")
    indexed_states = (
        sample.state.withColumn("sample", lit(i)) for i, sample in enumerate(samples)
    )
    states = reduce(DataFrame.union, indexed_states).drop("sums")
    requests = _map_rows(
        counts["shard", "vocabulary"], sampler.ask_homes, lm_shards.REPORT_SCHEMA
    )
    responses = (
        _group_by_shard(sampler, requests.union(singletons))
        .cogroup(_group_by_shard(sampler, states.filter(partner == LOCAL_TOTALS_ROW)))
        .applyInArrow(
            lambda group, totals: sampler.tell_chances(group, totals, roots),
            lm_shards.CHANCES_SCHEMA,
        )
        .unionByName(states.filter(partner == SEATING_ROW), allowMissingColumns=True)
    )
    averaged = (
        _group_by_shard(sampler, counts)
        .cogroup(_group_by_shard(sampler, responses))
        .applyInArrow(lambda row, group: sampler.average(row, group), MODEL_SCHEMA)
    )
    return LanguageModel(
        materialize(averaged, "zstd"),
        sampler.sharding,
        n_tokens=roots[-1].sums.customers,
        n_types=roots[-1].n_types,
        unknown_chance=sum(map(sampler.unknown_chance, roots)) / len(roots),
    )


def _group_by_shard(sampler: Sampler, df: DataFrame) -> GroupedData:
    return df.repartition(sampler.sharding.n_shards, "shard").groupBy("shard")


def _map_rows(
    shards: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    return shards.mapInArrow(
        lambda batches: (
            func(batch.slice(i, 1)) for batch in batches for i in range(len(batch))
        ),
        schema,
    )
