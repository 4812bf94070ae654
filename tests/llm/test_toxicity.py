"""Tests for deobfuscation and toxicity scoring. All insults and obfuscations are synthetic."""

import math
import random
from collections import Counter
from itertools import product
from string import ascii_lowercase

import pytest

from rollcall.llm.deobfuscation import Deobfuscator, build_lattice
from rollcall.llm.toxicity import ToxicityModel
from tests.llm.support import EDGE_CASE_TEXTS, VOCABULARY, documents, prose
from tests.support import create_df, collect_sorted_rows

INSULTS = ("idiot", "loser", "worthless")
ENGLISH_TEXT = (
    "you are a worthless idiot and a loser, i said to all good people in room 101. "
    * 200
)


@pytest.fixture(scope="module")
def deobfuscator():
    return Deobfuscator(
        Counter(ENGLISH_TEXT[i : i + 4] for i in range(len(ENGLISH_TEXT) - 3))
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [prose(rng, rng.randint(20, 300)) for _ in range(400)]
    for doc_id in range(0, 400, 8):
        texts[doc_id] += " " + " ".join(
            rng.choices(INSULTS, k=2 + len(texts[doc_id]) // 500)
        )
    # Harmless words in a heavily duplicated toxic document must not be learned as toxic.
    texts += [f"{texts[0]} gardening {i}" for i in range(100)]
    labels = [
        (doc_id, int(doc_id % 8 == 0 or doc_id >= 400)) for doc_id in range(len(texts))
    ]
    labels += [(None, 1), (1, None), (0, 0), (-5, 1)]
    corpus_df = documents(spark, [*enumerate(texts), (0, texts[0]), (None, None)])
    return ToxicityModel.fit(
        corpus_df, create_df(spark, "doc_id long, toxic int", labels)
    )


@pytest.mark.parametrize(
    "written, restored",
    [
        ("You 1d10t", "you idiot"),
        ("a W0RTHLE$$ l053r, all", "a worthless loser, all"),
        ("a worthless i d i o t and", "a worthless idiot and"),
        ("i.d.i.o.t\ni-d-1-0-t", "idiot\nidiot"),
        ("idiooooot and gooooood idiiot", "idiot and good idiot"),
        ("all good  people in room 101.", "all good  people in room 101."),
        ("order r0000 of 1000g", "order r0000 of 1000g"),
        ("iiidiot \U0001f600 l o s e r idiottt", "idiot \U0001f600 loser idiot"),
        ("   ---- ....\n\n\n", "   ---- ....\n\n\n"),
        ("", ""),
    ],
)
def test_restores_obfuscated_words_and_preserves_plain_text(
    deobfuscator, written, restored
):
    assert deobfuscator.restore(written) == restored


@pytest.mark.parametrize(
    "written", ["1d10t", "l 0 5 e r", "g00ood", "a11", "$$|", "p3.0.p.l"]
)
def test_viterbi_finds_lowest_cost_path(deobfuscator, written):
    def compute_cost(path: tuple) -> float:
        text = " " + "".join(candidate for candidate, _ in path)
        ngrams = (text[max(end - 4, 0) : end] for end in range(2, len(text) + 1))
        return sum(penalty for _, penalty in path) - sum(
            math.log(deobfuscator.chance(ngram)) for ngram in ngrams
        )

    best_path = min(product(*build_lattice(written + " ")), key=compute_cost)
    assert deobfuscator.decode(written) + " " == "".join(
        candidate for candidate, _ in best_path
    )


def test_detects_obfuscated_insults_after_training_on_plain_text(spark, model):
    rng = random.Random(1)
    toxic = [
        "idiot loser",
        "1d10t l0ser",
        "i d i o t and loooser",
        "W0RTHLESS!! idiots",
    ]
    clean = ["gardening gardening gardening", "baba 101", ""]
    texts = [f"{prose(rng, 40)} {suffix}" for suffix in toxic + clean]
    texts += [
        prose(rng, 100_000) + " idiot loser" * 800,
        prose(rng, 100_000),
        "a1" * 20_000,
    ]
    texts += EDGE_CASE_TEXTS
    scored_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", model.assess("text")["score"]
    )

    assert all(0 <= score <= 1 for _, score in collect_sorted_rows(scored_df))
    assert [
        doc_id for doc_id, score in collect_sorted_rows(scored_df) if score >= 0.5
    ] == [0, 1, 2, 3, 7]


def test_learns_rare_insults_from_shared_prefix(spark):
    rng = random.Random(2)
    texts = [f"{prose(rng, 60)} grub" for _ in range(300)]
    letters = iter(ascii_lowercase)
    for doc_id in range(4):
        texts[doc_id] += "".join(f" grub{next(letters)}er" for _ in range(4))
    # A prefix seen in only one document must not be learned, however many words share it.
    texts[0] += "".join(f" rose{suffix}" for suffix in VOCABULARY[:20])
    labels_df = create_df(
        spark, "doc_id long, toxic int", [(n, int(n < 4)) for n in range(300)]
    )
    model = ToxicityModel.fit(documents(spark, list(enumerate(texts))), labels_df)

    unseen_texts = [
        "grubface grubling grubster",
        "grub grub grub",
        "rosebababa rosebud rosewood",
    ]
    filtered_df = model.drop_toxic(documents(spark, list(enumerate(unseen_texts))))
    assert collect_sorted_rows(filtered_df.select("doc_id")) == [(1,), (2,)]


def test_drop_toxic_preserves_non_toxic_rows(spark, model):
    clean_records = [(1, "baba"), (1, "baba"), (None, None)]
    filtered_df = model.drop_toxic(
        documents(spark, [*clean_records, (2, "idiot loser")])
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        documents(spark, clean_records)
    )


def test_model_trained_without_labels_drops_no_rows(spark):
    corpus_df = documents(spark, [(1, "idiot"), (2, None)])
    unlabelled_model = ToxicityModel.fit(
        corpus_df, create_df(spark, "doc_id long, toxic int", [])
    )
    assert unlabelled_model.drop_toxic(corpus_df).count() == 2
