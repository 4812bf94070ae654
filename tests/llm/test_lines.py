"""Tests for quality rules and line deduplication. All pages and boilerplate are synthetic."""

import random
from collections import Counter

from rollcall.llm.line_dedup import drop_boilerplate_lines
from rollcall.llm.quality import clean_lines
from rollcall.llm.text import WHITE_SPACE
from rollcall.llm.url_filter import extract_host
from tests.llm.support import EDGE_CASE_TEXTS, documents, sort_records
from tests.support import create_df, collect_sorted_rows

ARTICLE = (
    "The river rose all night, and by morning the lower town had moved up the hill. "
    * 3
)


def test_removes_low_quality_lines_and_rejects_documents_that_lose_too_much_text(spark):
    junk_lines = [
        "Home | News | About",
        "© 2020. All Rights Reserved.",
        "click here",
        "BUY!! NOW!! OK!!",
    ]
    texts = [
        "\n".join([junk_lines[0], ARTICLE, "", *junk_lines[1:]]),
        "\n".join(["Short one.", *junk_lines]),
        None,
        " \n",
    ]
    cleaned_df = clean_lines(documents(spark, [*enumerate(texts), (3, " \n")]))
    results = cleaned_df.orderBy("doc_id").collect()

    assert [row.cleaned_text for row in results] == [
        ARTICLE + "\n",
        "Short one.",
        None,
        " \n",
        " \n",
    ]
    assert [row.kept for row in results] == [True, False, False, False, False]
    assert results[0].removed_lines == [
        (0, "navigation"),
        (3, "boilerplate"),
        (4, "punctuation"),
        (5, "punctuation"),
    ]
    assert [row.lost_share for row in results[1:3]] == [73 / 83, 0]
    assert results[2].removed_lines == [] and results[2].lines == "extra"


def test_keeps_prose_with_varied_endings_quotes_and_non_latin_scripts(spark):
    lines = [
        'He said "no."',
        "It works. mail@example.com",
        "今日は晴れです。",
        ARTICLE + "See the terms of use.",
    ]
    [row] = clean_lines(documents(spark, [(1, "\n".join(lines * 20_000))])).collect()
    assert row.kept and row.removed_lines == []


def test_boilerplate_removal_matches_brute_force(any_spark):
    rng = random.Random(0)

    def generate_line() -> str:
        return rng.choice(["line {}", " line {}\r"]).format(int(rng.paretovariate(0.4)))

    sites = ["hot"] * 3 + ["b", "", None]
    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 9))) for _ in range(400)
    ] + EDGE_CASE_TEXTS
    records = [(doc_id, text, rng.choice(sites)) for doc_id, text in enumerate(texts)]
    records += [records[0], (None, "line 1\nline 2", "tiny"), (None, "line 1", "tiny")]
    pages_per_site = Counter(site for _, _, site in records)
    doc_frequencies = Counter(
        (site, key)
        for _, text, site in records
        for key in {line.strip(WHITE_SPACE) for line in (text or "").split("\n")} - {""}
    )
    boilerplate = {
        key
        for key, n in doc_frequencies.items()
        if n >= 3 and n / pages_per_site[key[0]] > 0.1
    }

    def remove_boilerplate(text: str, site: str) -> str:
        return "\n".join(
            x
            for x in text.split("\n")
            if (site, x.strip(WHITE_SPACE)) not in boilerplate
        )

    expected = [
        (doc_id, text and remove_boilerplate(text, site), site, "extra")
        for doc_id, text, site in records
    ]
    cleaned_df = drop_boilerplate_lines(
        documents(any_spark, records), "source", max_ratio=0.1
    )
    assert len(boilerplate) > 20
    assert collect_sorted_rows(
        cleaned_df["doc_id", "text", "source", "site"]
    ) == sort_records(expected)


def test_max_ratio_is_an_exclusive_per_host_threshold(spark):
    pages = [
        (f"https://A.example/{n}", f"menu\nstory {n}" if n else "story")
        for n in range(4)
    ]
    pages += [
        (f"http://b.example/{n}", "menu\nmenu" if n < 3 else "") for n in range(6)
    ]
    pages_df = create_df(spark, "url string, text string", pages)
    cleaned_rows = collect_sorted_rows(
        drop_boilerplate_lines(pages_df, extract_host("url"), max_ratio=0.5)
    )

    assert cleaned_rows[0] == ("http://b.example/0", "menu\nmenu", 2, 0)
    assert cleaned_rows[-1] == ("https://A.example/3", "story 3", 2, 1)


def test_removes_boilerplate_from_very_long_pages(spark):
    text = "\n".join(map(str, range(60_000)))
    pages_df = documents(spark, [(n, f"{text}\nown {n}", "s") for n in range(3)])
    cleaned_df = drop_boilerplate_lines(pages_df, "source")
    assert collect_sorted_rows(cleaned_df["text", "n_dropped_lines"]) == [
        (f"own {n}", 60_000) for n in range(3)
    ]
