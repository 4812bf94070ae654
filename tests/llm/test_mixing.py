"""Tests for source mixing: target sizes, exponentially tilted sampling rates and copy counts."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from rollcall.llm.mixing import mix_sources, named_weights, repeat_rows, cyclic_weights
from rollcall.llm.text import count_words
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import create_df, collect_sorted_rows


def test_sampling_rates_meet_targets_and_copy_counts_approximate_them(any_spark):
    rng = random.Random(0)
    docs_per_source = {
        "B": 30,
        "a": 300,
        "é": 400,
        "\uffff": 200,
        "\U0001f600": 5,
        None: 60,
    }
    records = [
        (rng.randrange(900), "w " * int(rng.lognormvariate(3, 1)), source)
        for source, n_documents in docs_per_source.items()
        for _ in range(n_documents)
    ]
    records += [(None, text, "a") for text in EDGE_CASE_TEXTS] + [
        (7, "w " * 20, "é")
    ] * 500
    documents_df = documents(any_spark, records)

    def mix(df):
        return mix_sources(df, count_words("text"), cyclic_weights((5, 2, 1)), 1.5)

    mixed_df = mix(documents_df)
    rows_by_source = defaultdict(list)
    for row in mixed_df.collect():
        rows_by_source[row.source].append(row)
    targets = {source: rows[0].target for source, rows in rows_by_source.items()}
    weights = dict(zip(docs_per_source, (5, 2, 1) * 2))
    target_per_weight = max(
        targets[source] / weights[source] for source in docs_per_source
    )

    assert sum(map(len, rows_by_source.values())) == len(records)
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(rows[0].source_size for rows in rows_by_source.values())
    )
    for source, rows in rows_by_source.items():
        source_size = sum(row.size for row in rows)
        target = targets[source]
        tilts = [
            math.log(row.rate) / row.size for row in rows if row.size and row.rate < 2
        ]
        assert target == pytest.approx(
            min(2 * source_size, target_per_weight * weights[source])
        )
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            target, rel=1e-5
        )
        assert all(abs(row.copies - row.rate) < 1 and row.copies <= 2 for row in rows)
        size_error = abs(sum(row.copies * row.size for row in rows) - target)
        assert size_error <= (
            max(row.size for row in rows) / 2 if len(rows) < 100 else 20
        )
    columns = ["doc_id", "text", "source", "weight", "copies"]
    assert collect_sorted_rows(
        mix(documents_df.repartition(5))[columns]
    ) == collect_sorted_rows(mixed_df[columns])


def test_resamples_rows_by_named_weights_without_python_udfs(spark, capsys):
    records = [
        (1, "a b", "wanted"),
        (2, "c d", "unlisted"),
        (3, "e " * 100_000, None),
        (4, "", "blank"),
    ]
    weights = named_weights({"wanted": 1, None: 1, "blank": 1})
    resampled_df = repeat_rows(
        mix_sources(documents(spark, records), count_words("text"), weights, 9, 3)
    )
    resampled_df.explain()

    assert [
        doc_id for doc_id, in collect_sorted_rows(resampled_df.select("doc_id"))
    ] == [1, 1, 1, 3, 3, 3, 4]
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize("budget", [0.001, 1.9999])
def test_meets_extreme_targets_with_skewed_document_sizes(spark, budget):
    sizes = [1] * 500 + [50] * 20 + [1_000_000]
    sizes_df = create_df(
        spark,
        "doc_id long, n long, source string",
        [(*row, "s") for row in enumerate(sizes)],
    )
    mixed_df = mix_sources(sizes_df, col("n"), named_weights({"s": 1}), budget)

    assert mixed_df.selectExpr("sum(rate * n)").first()[0] == pytest.approx(
        budget * sum(sizes), rel=1e-5
    )
