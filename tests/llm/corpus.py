"""Small test corpora in pseudo-languages. All text is synthetic."""

import random

from formlake.session import create_small_dataframe

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at wh ing".split(),
    "de": "sch ung keit ver ge be ch ei au zu pf ü ß".split(),
    "fr": "eau eux oi ou ai que elle ier é è ç ment".split(),
    "ru": "ст но то на ен ов ни ра во ко жи ый".split(),
}

# Extra input columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = """
id anchor bucket label fold counts group count doc passages row copy score shard n_tokens kept
form cuts draws bytes slab ids values rank size total
""".split()
COLUMNS = ", ".join(
    [
        "doc_id bigint",
        *(
            f"`{name}` string"
            for name in ["text", "lang", "source", *CONFLICTING_COLUMN_NAMES]
        ),
    ]
)


def words(seed, length, lang="en"):
    rng = random.Random(f"{seed} {lang}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(length)
    ]


def generate_text(seed, length=80, lang="en"):
    return " ".join(words(seed, length, lang))


LONG_TEXT = generate_text("long", 120_000)

# Null, empty, whitespace-only, very long and duplicate documents, plus one with a null ID.
EDGE_CASE_ROWS = [
    (-1, None, None, None),
    (-2, "", "en", None),
    (-3, " \n\t\x0b ", None, "web"),
    (-4, LONG_TEXT, "en", "web"),
    (-5, generate_text("twice"), "en", "web"),
    (-5, generate_text("twice"), "en", "web"),
    (None, generate_text("nameless"), "en", "web"),
]

# Four invalid vectors, followed by empty, short, very long and duplicate vectors, plus one with a null ID.
EDGE_CASE_VECTORS = [
    (-1, None),
    (-2, [0.5, None]),
    (-3, [float("nan"), 0.5]),
    (-4, [0.5, float("-inf")]),
    (-5, []),
    (-6, [-0.3]),
    (-7, [0.01] * 5_000),
    (-8, [0.9, 0.9]),
    (-8, [0.9, 0.9]),
    (None, [0.9, 0.9]),
]


def embeddings(spark, rows):
    """Create a DataFrame from ``(vec_id, embedding)`` rows, adding the conflicting columns."""
    schema = ", ".join(
        [
            "vec_id bigint, embedding array<double>",
            *(f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES),
        ]
    )
    return create_small_dataframe(
        spark, [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows], schema
    ).coalesce(2)


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)``, adding conflicting columns."""
    padded_rows = [
        (*row, *("en", "web")[len(row) - 2 :], *CONFLICTING_COLUMN_NAMES)
        for row in rows
    ]
    return create_small_dataframe(spark, padded_rows, COLUMNS).coalesce(2)


def labels(spark, label_col, rows):
    schema = f"doc_id bigint, {label_col} int, text string, label string"
    return create_small_dataframe(
        spark, [(*row, "clash", "clash") for row in rows], schema
    )


def collect_by_id(df):
    return {row.doc_id: row for row in df.collect()}
