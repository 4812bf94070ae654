"""Small input tables full of awkward rows. All of it is made up for the tests, damage included."""

import json
import random
from datetime import timedelta

from tests.support import make_timestamp, entries, post, make_response

NAMES = [
    ("Person", "Ada"),
    ("Person", "ADA"),
    ("Person", "Ada Brook"),
    ("Person", "Ada Brook Hall"),
    ("Person", "Day-Lewis"),
    ("Place", "Brook Hall"),
    ("Place", "Lima"),
    ("Place", "Lima"),
    ("Place", "Lima Lima"),
    ("Place", "Avon"),
    ("Place", "Zürich"),
    ("Place", "Москва"),
    ("Place", "𐐀𐐁𐐂𐐃𐐄𐐅"),
    ("Place", "Oslo "),
    ("place", "Quito"),
    ("University", "Avon"),
    ("Organization", "Marble"),
    ("Organization", "Marbles"),
    ("Organization", "Mammoth"),
    ("Technology", "Node.js"),
    ("ProgrammingLanguage", "C++"),
    ("ProgrammingLanguage", "C"),
    ("ProgrammingLanguage", "F#"),
    ("total", "Sum"),
    ("Event", "Unseen"),
    ("Event", "Filtered"),
    ("Event", "++"),
    ("Event", ""),
]

OTHER_WORDS = (
    "the of in at near with 😀 ウェド Ada, (Lima) #Avon Ada Brook zurich Marbel marblé mamoth "
    "mammmoth xmammoth arble 𐐨𐐩𐐪𐐫𐐬 Newname Newname Newname newname Other​name C+++ 42 \x1f"
).split(" ")

SEPARATORS = [" "] * 12 + ["  ", "\t", "\n", "\r\n", "\x0b", "\x0c", "　", ". ", "-"]
BLANKS = [None, "", " ", "\t\n\x00", " "]

VALID_CHILD = '{"data": {"title": "Ada", "selftext": "in Lima"}}'
VALID_BODY = f'{{"data": {{"children": [{VALID_CHILD}]}}}}'

MALFORMED_BODIES = [
    "",
    " ",
    "null",
    "[]",
    "<html>busy</html>",
    '{"data": {}}',
    '{"data": []}',
    '{"data": {"children": {}}}',
    '{"data": {"children": null}}',
    '{"data": {"children": "[]"}}',
    VALID_BODY[:-1],
    VALID_BODY + " x",
    VALID_BODY + VALID_BODY,
    VALID_BODY + "," + VALID_BODY,
    f"[{VALID_BODY}]",
    VALID_BODY.replace('"', "'"),
    VALID_BODY.replace("children", "Children"),
    VALID_BODY.replace("in Lima", "in\tLima"),
]

MALFORMED_CHILDREN = [
    None,
    7,
    [],
    {},
    VALID_CHILD,
    {"data": None},
    {"data": "text"},
    {"data": [{"title": "a", "selftext": "b"}]},
    {"data": {}},
    {"data": {"title": "Ada"}},
    {"data": {"Title": "Ada", "selftext": "b"}},
    {"data": {"title": None, "selftext": "b"}},
    {"data": {"title": 5, "selftext": "b"}},
    {"data": {"title": "a", "selftext": {"text": "b"}}},
]

MALFORMED_MANIFESTS = [
    None,
    "",
    "[]",
    "null",
    "ask around",
    '{"name": "a", "url": "url0"}',
    '[{"name": "a", "url": "url0"}',
    '[{"name": "a", "url": "url0"}] x',
    '[{"name": "a", "url": "url0"}, null]',
    '[{"name": "a", "url": "url0"}, "url1"]',
    '[[{"name": "a", "url": "url0"}]]',
    "[{'name': 'a', 'url': 'url0'}]",
    '[{}, {"name": "a"}, {"Name": "a", "url": "url0"}, {"name": 1, "url": "url0"}]',
    '[{"name": "", "url": ""}, {"name": "a", "url": null}, {"name": "a", "url": ["url0"]}]',
]

DICTIONARY_FILES = [
    ("current", "people.txt", "# people\r\n\r\n \tAda  \r\nADA\rDay-Lewis\nAda Brook"),
    (
        "current",
        "places.txt",
        "Lima\nLima\n  # Avon\nAvon\nZürich\nМосква \n\x1fQuito\x00\n",
    ),
    ("current", "universities.txt", "Avon\n"),
    ("current", "languages.txt", "C++\nF#\nC # the old one\n"),
    ("current", "organizations.txt", "Marble\nUnseen\n"),
    ("current", "technologies.txt", "Node.js\n"),
    ("next", "people.txt", "Ada\nada\nMarble\nNever\n"),
    ("next", "places.txt", "Lima\nAvon\nAvon\nZürich\nМосква\n"),
    ("next", "languages.txt", "C++\nC\n"),
    ("damaged", "people.txt", "Ada"),
    ("damaged", "places.txt", ""),
    ("damaged", "languages.txt", None),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate skewed input tables.

    One URL, one feed and one group of duplicates each account for about a third of their table.
    """
    rng = random.Random(seed)
    return {
        "manifests": _generate_manifests(rng),
        "feed_responses": _generate_responses(rng),
        "dictionary_files": [
            {"folder": folder, "file_name": name, "content": content}
            for folder, name, content in DICTIONARY_FILES
        ],
        "posts": _generate_posts(rng),
        "gazetteer": entries(
            *NAMES, *(("Place", f"Link{index}") for index in range(40))
        ),
        "labeled_posts": _generate_labeled_posts(rng),
    }


def _text(rng: random.Random, max_words: int, nullable: bool = True) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(BLANKS if nullable else BLANKS[1:])
    names = [name for _, name in NAMES if name not in ("Unseen", "Filtered")]
    words = rng.choices(names + OTHER_WORDS, k=rng.randint(1, max_words))
    case_fns = rng.choices(
        [str, str, str, str, str, str.upper, str.lower], k=len(words)
    )
    return "".join(
        case_fn(word) + rng.choice(SEPARATORS) for case_fn, word in zip(case_fns, words)
    )


def _generate_url(rng: random.Random, n_urls: int) -> str:
    return "url0" if rng.random() < 0.33 else f"url{rng.randrange(n_urls)}"


def _generate_manifests(rng: random.Random) -> list[dict]:
    def generate_subscription() -> dict:
        url = _generate_url(rng, 24) + rng.choice([""] * 9 + [" "])
        return {
            "url": url,
            "name": rng.choice(["a", "B", "é", ""]),
            "extra": {"url": 1},
        }

    valid_manifests = [
        json.dumps(
            [generate_subscription() for _ in range(rng.randint(1, 9))],
            indent=rng.choice([None, 2]),
        )
        for _ in range(30)
    ]
    return [
        {"manifest_id": manifest_id, "path": f"{manifest_id}.json", "content": content}
        for manifest_id, content in enumerate(MALFORMED_MANIFESTS + valid_manifests)
    ]


def _generate_responses(rng: random.Random) -> list[dict]:
    def generate_child() -> dict:
        extra = rng.choice([1, 2.5, 1e40, True, None, "x", [1], {"title": "quoted"}])
        fields = {"title": _text(rng, 3, False), "selftext": _text(rng, 9, False)}
        return {
            "kind": "post",
            "data": {rng.choice(["edited", "a.b", ""]): extra, **fields},
        }

    def generate_body(*malformed_children) -> str:
        children = rng.choices(child_pool, k=rng.randint(0, 4)) + list(
            malformed_children
        )
        rng.shuffle(children)
        return json.dumps(
            {"data": {"children": children}}, ensure_ascii=rng.random() < 0.5
        )

    child_pool = [generate_child() for _ in range(40)]
    metadata_values = {
        "id": ["a", "b", "A", "", None, 7, "c"],
        "author": ["ann", "", None, ["ann"]],
        "created_utc": [
            1.7e9,
            1700000000.9,
            0,
            -0.5,
            4102444800,
            4102444800.5,
            "5",
            True,
            1e40,
        ],
    }
    for i, child in enumerate(child_pool):
        child["data"] |= {
            name: values[i % len(values)] for name, values in metadata_values.items()
        }
    bodies = [generate_body() for _ in range(110)] + [
        generate_body(malformed) for malformed in MALFORMED_CHILDREN * 2
    ]
    bodies += MALFORMED_BODIES + [None] * 100
    rng.shuffle(bodies)
    return [
        make_response(
            fetch_id, content, _generate_url(rng, 20), hours=6 * rng.randrange(30)
        )
        for fetch_id, content in enumerate(bodies)
    ]


def _generate_posts(rng: random.Random) -> list[dict]:
    posts = []
    for post_id in range(260):
        created_at = make_timestamp(3 * rng.randrange(170))
        columns = {
            "feed_id": 0 if rng.random() < 0.33 else rng.randrange(30),
            "author_id": rng.choice([None, *range(20)]),
            "created_at": None if rng.random() < 0.05 else created_at,
        }
        for delay_hours in rng.sample(
            [-1, 0, 5, 24, 24.001, 90], rng.choice([1, 1, 2, 3])
        ):
            columns["fetched_at"] = created_at + timedelta(hours=delay_hours)
            row = post(post_id, _text(rng, 9), _text(rng, 3), **columns)
            posts += [row] * rng.choice([1, 1, 1, 2])
    for link in range(39):
        posts += [
            post(300 + link, f"Link{link} Link{link + 1}", feed_id=40 + link // 6)
        ] * 2
    for mirror_id in range(50, 54):
        posts.append(
            post(350 + mirror_id, "Link1 Link2 Link3 Link4 Link5", feed_id=mirror_id)
        )
    posts += [
        post(
            500,
            "Ada ada in Lima Lima Lima",
            "Ada Brook",
            created_at=make_timestamp(200),
        )
    ] * 280
    posts += [post(501, "Filtered", None, feed_id=60), post(502, "Brook Hall", "Ada")]
    posts.append(post(503, "😀 the, " * 700 + "Ada Brook Hall … " * 70 + "Mammoth"))
    posts.append(
        post(
            504,
            "Ada Lima",
            created_at=make_timestamp(-500_001),
            fetched_at=make_timestamp(-500_000),
        )
    )
    for index, name in enumerate(["Zürich"] * 6 + ["Elsewhere"] * 2):
        posts.append(post(510 + index, f"visiting {name}"))
    rng.shuffle(posts)
    return posts


def _generate_labeled_posts(rng: random.Random) -> list[dict]:
    annotations = [
        {"entity_type": entity_type, "entity": name} for entity_type, name in NAMES
    ]
    annotations += [
        None,
        {"entity_type": None, "entity": "Ada"},
        {"entity_type": "Odd", "entity": None},
    ]
    annotations.append({"entity_type": "Unlisted", "entity": "Newname"})
    return [
        {
            "sample_id": sample_id,
            "title": _text(rng, 3),
            "selftext": _text(rng, 9),
            "marks": (
                rng.choices(annotations, k=rng.randrange(9)) if sample_id % 9 else None
            ),
            "holdout": sample_id % 4 == 0,
        }
        for sample_id in range(80)
    ]
