"""Tests for token matching, phrase matching and dictionary expansion."""

from collections import Counter, defaultdict
from itertools import count, pairwise

from pyspark.sql.functions import col

from rollcall.operators import curation, phrases
from rollcall.operators.bootstrap import bootstrap_names
from rollcall.operators.matching import count_entities
from rollcall.plans import curation as curation_jobs
from tests.support import (
    entries,
    create_df,
    is_kept,
    post,
    read_records,
    collect_sorted_rows,
    create_input_df,
    tokens,
)


def test_count_entities_accepts_any_text_column(any_spark):
    texts = [
        ("ada ADA Ada",),
        ("Ada, Éva Ada Lee",),
        (None,),
        ("x " * 200_000 + "eva",),
    ]
    dictionary = entries("Ada", "Eva", "Eva", "Ada Lee", ("Place", "ada"), "Unseen")
    counts_df = count_entities(
        create_df(any_spark, "note string", texts),
        "note",
        create_input_df(any_spark, "gazetteer", dictionary),
    )
    assert collect_sorted_rows(counts_df) == [
        ("Person", "Ada", 2),
        ("Person", "Eva", 2),
        ("Place", "ada", 2),
    ]


def test_spans_are_leftmost_longest_and_preserve_original_text(any_spark):
    dictionary = entries("New York", "York Times", "New", "new-york", "Times", "İz")
    posts = [post(1, "😀İZ (NEW\nyork) Times, new", title="York New")] * 2
    spans_df = phrases.find_spans(
        create_input_df(any_spark, "posts", posts),
        create_input_df(any_spark, "gazetteer", dictionary),
    )
    assert collect_sorted_rows(
        spans_df.select("field", "start_pos", "entry_id", "surface")
    ) == [
        ("selftext", 1, 6, "İZ"),
        ("selftext", 5, 1, "NEW\nyork"),
        ("selftext", 15, 5, "Times"),
        ("selftext", 22, 3, "new"),
        ("title", 5, 3, "New"),
    ]


def test_finds_all_spans_in_long_text(spark):
    posts_df = create_input_df(
        spark, "posts", [post(1, ("word " * 99 + "Ada. ") * 2000)]
    )
    spans_df = phrases.find_spans(
        posts_df, create_input_df(spark, "gazetteer", entries("Ada"))
    )
    assert collect_sorted_rows(spans_df.select("start_pos")) == [
        (495 + 500 * i,) for i in range(2000)
    ]


def test_misspellings_have_edit_distance_one(spark):
    matching_tokens = [
        "arble",
        "marbl",
        "xmarble",
        "marrble",
        "marblex",
        "márble",
        "marbla",
    ]
    non_matching_tokens = [
        "marbel",
        "marb",
        "marble,",
        "marb1e",
        "marbled",
        "limo",
        "m" * 50_000,
    ]
    misspellings_df = curation.find_misspellings(
        create_input_df(
            spark, "posts", [post(1, " ".join(matching_tokens + non_matching_tokens))]
        ),
        create_input_df(spark, "gazetteer", entries("Marble", "Marbled", "Lima")),
    )
    assert collect_sorted_rows(misspellings_df.filter(col("term") == "marble")) == [
        (t, "marble", 1) for t in sorted(matching_tokens)
    ]
    assert collect_sorted_rows(misspellings_df.filter(col("term") != "marble")) == [
        ("marblex", "marbled", 1)
    ]


def reference_bootstrap(posts: list[dict], dictionary: list[dict]) -> list[tuple]:
    bigrams = [
        pair
        for row in posts
        if is_kept(row)
        for pair in pairwise(tokens(row["selftext"]))
    ]
    left_counts = Counter(a for a, _ in bigrams)
    right_counts = Counter(b for _, b in bigrams)
    dictionary_types = defaultdict(set)
    for entry in dictionary:
        dictionary_types[entry["entity"].lower()].add(entry["entity_type"])
    known_types = {
        name: min(types) for name, types in dictionary_types.items() if len(types) == 1
    }
    discovered = []
    for iteration in count(1):
        votes = Counter((a, known_types[b]) for a, b in bigrams if b in known_types)
        cues = {
            a: entity_type
            for (a, entity_type), n in votes.items()
            if n >= 5 and 2 * n > left_counts[a]
        }
        votes = Counter((b, cues[a]) for a, b in bigrams if a in cues)
        new_entries = [
            (b, entity_type, iteration, n)
            for (b, entity_type), n in votes.items()
            if n >= 2
            and 2 * n > right_counts[b]
            and b not in known_types
            and b not in dictionary_types
        ]
        if not new_entries:
            return sorted(discovered)
        discovered += new_entries
        known_types.update((b, entity_type) for b, entity_type, _, _ in new_entries)


def test_bootstrap_learns_new_cues_across_iterations(any_spark):
    texts = (
        ["dr Ada"] * 20
        + ["dr Bo"] * 6
        + ["dr Both"] * 2
        + ["dr Once", "dr Half", "x Half"]
    )
    texts += ["prof Bo"] * 5 + ["prof Cy"] * 2 + ["rare Ada"] * 4 + ["rare Dee"] * 2
    posts = [post(post_id, text) for post_id, text in enumerate(texts)]
    dictionary = entries("Ada", "Both", ("Place", "both"))
    discovered_df = bootstrap_names(
        create_input_df(any_spark, "posts", posts),
        create_input_df(any_spark, "gazetteer", dictionary),
    )

    assert collect_sorted_rows(discovered_df) == [
        ("bo", "Person", 1, 6),
        ("cy", "Person", 2, 2),
    ]
    assert collect_sorted_rows(discovered_df) == reference_bootstrap(posts, dictionary)


def test_bootstrap_matches_brute_force(spark, sample_dir):
    posts = read_records(sample_dir, "posts")
    dictionary = read_records(sample_dir, "gazetteer")
    expected = reference_bootstrap(posts, dictionary)
    assert (
        collect_sorted_rows(curation_jobs.dictionary_bootstrap(spark, sample_dir))
        == expected
    )
