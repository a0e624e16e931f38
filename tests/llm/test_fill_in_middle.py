"""Tests for the wavelet matrix and fill-in-the-middle transform against pure-Python reference implementations."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from formlake.llm.fill_in_middle import (
    UNITS,
    FillInMiddle,
    Sentinels,
    split_into_contexts,
    find_split_points,
)
from formlake.llm.wavelet_matrix import WaveletMatrix
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
)

EDGE_CASE_TEXTS = [
    "😑",
    "é😑\n\n  x\ty \n",
    "<",
    "<P",
    "P>S><M",
    "a <S> b",
    "<M>",
    "\0",
    "é\r\n",
    "漢" * 1_500_000,
]


def split_units(text, unit):
    if unit == "code_point":
        return list(text)
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    return (
        lines
        if unit == "line"
        else [
            word for line in lines for word in re.findall(r"\S+\s*|\s+", line, re.ASCII)
        ]
    )


def split_prefix_middle_suffix(text, unit, draws):
    units = split_units(text, unit)
    start, stop = sorted(draw % (len(units) + 1) for draw in draws)
    return (
        len(units),
        "".join(units[:start]),
        "".join(units[start:stop]),
        "".join(units[stop:]),
    )


def reference_fill_in_middle(doc_id, text, fim, salt=""):
    digest = hashlib.sha256(
        f"{fim.seed}:{'' if doc_id is None else doc_id}{salt}".encode()
    ).hexdigest()
    *split_draws, apply_draw, format_draw = (
        int(digest[start : start + 8], 16) for start in range(0, 32, 8)
    )
    n_units, prefix, middle, suffix = split_prefix_middle_suffix(
        text, fim.unit, split_draws
    )
    if (
        not text
        or apply_draw % 100 >= fim.percent
        or any(sentinel in text for sentinel in fim.sentinels)
    ):
        return text, "plain", n_units, None, None
    fim_format = "spm" if format_draw % 100 < fim.spm_percent else "psm"
    segments = dict(
        zip("psm", map(str.__add__, fim.sentinels, (prefix, suffix, middle)))
    )
    return (
        "".join(map(segments.get, fim_format)),
        fim_format,
        n_units,
        len(prefix),
        len(middle),
    )


@settings(deadline=None)
@given(
    st.integers(1, 3), st.sampled_from([0, 1, 63, 64, 65, 128, 700]), st.integers(0, 99)
)
def test_rank_and_select_match_brute_force(depth, length, seed):
    rng = np.random.default_rng(seed)
    symbols = rng.choice(
        1 << depth, length, p=rng.dirichlet([0.3] * (1 << depth))
    ).astype(np.uint8)
    matrix = WaveletMatrix(symbols, depth)
    symbol_list = symbols.tolist()
    for symbol in range(1 << depth):
        positions = [
            position for position, value in enumerate(symbol_list) if value == symbol
        ]
        counts = [symbol_list[:stop].count(symbol) for stop in range(length + 1)]
        assert matrix.rank(symbol, np.arange(length + 1)).tolist() == counts
        assert matrix.select(symbol, np.arange(len(positions))).tolist() == positions


@settings(deadline=None, max_examples=300)
@given(
    st.sampled_from(list(UNITS)),
    st.lists(
        st.tuples(
            st.text("ab \n\t\r\0é漢😑\xa0", max_size=90),
            st.integers(0, 99),
            st.integers(0, 99),
        ),
        min_size=1,
    ),
)
def test_batched_split_points_match_per_text_reference(unit, rows):
    texts = pa.array([b"left out", *(text.encode() for text, *_ in rows)])[1:]
    actual = find_split_points(
        texts, np.array([draws for _, *draws in rows]).T, unit
    ).to_pylist()
    for (text, *draws), splits in zip(rows, actual, strict=True):
        n_units, prefix, middle, _ = split_prefix_middle_suffix(text, unit, draws)
        assert tuple(splits.values()) == (
            n_units,
            len(prefix),
            len(middle),
            len(prefix.encode()),
            len(middle.encode()),
        )


@pytest.mark.parametrize(
    "recipe",
    [
        FillInMiddle(),
        FillInMiddle("word", percent=100, spm_percent=50, seed=7),
        FillInMiddle("line", sentinels=Sentinels("<|pre|>", "<|suf|>", "«mid»")),
    ],
    ids=lambda recipe: recipe.unit,
)
def test_transform_matches_reference_and_round_trips(spark, recipe):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:-1] * 10,
        *(generate_text(n, 40, "ru").replace("но ", "но\n") for n in range(100)),
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    result_df = recipe.apply_to(documents(spark, rows))
    actual = result_df.withColumn(
        "restored", recipe.restore(F.col("text"), F.col("form"))
    ).collect()
    for (doc_id, text, *_), row in zip(rows, actual, strict=True):
        assert row[1:] == (
            *reference_fill_in_middle(doc_id, text or "", recipe),
            text or "",
        )
        assert (row.doc.doc_id, list(row.doc[3:])) == (doc_id, CONFLICTING_COLUMN_NAMES)
    assert {row.form for row in actual} == {"plain", "psm", "spm"} and any(
        row.middle_chars == 0 for row in actual
    )
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()


def split_contexts(text, unit, max_units):
    units = split_units(text, unit)
    return [
        "".join(units[start : start + max_units])
        for start in range(0, max(len(units), 1), max_units)
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.sampled_from(list(UNITS)),
    st.integers(1, 9),
    st.lists(st.text("ab \n\t\0é😑", max_size=70), min_size=1),
)
def test_batched_contexts_match_per_text_reference(unit, max_units, texts):
    batch = pa.array([b"left out", *map(str.encode, texts)])[1:]
    actual = [
        list(map(bytes.decode, contexts))
        for contexts in split_into_contexts(batch, max_units, unit).to_pylist()
    ]
    assert actual == [split_contexts(text, unit, max_units) for text in texts]


@pytest.mark.parametrize(("unit", "most_units"), [("code_point", 4_000), ("word", 150)])
def test_transforms_each_context_of_long_text_independently(spark, unit, most_units):
    fim = FillInMiddle(unit)
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 900, "ru")]),
    ]
    expected = [
        (
            doc_id,
            index,
            *reference_fill_in_middle(
                doc_id, context, fim, f"/{index}" if index else ""
            ),
        )
        for doc_id, text, *_ in rows
        for index, context in enumerate(split_contexts(text or "", unit, most_units))
    ]
    result_df = fim.apply_in_contexts(documents(spark, rows), most_units)
    assert [
        (row.doc.doc_id, *row[1:]) for row in result_df.collect()
    ] == expected and len(expected) > len(rows)
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert fim.apply_in_contexts(documents(spark, []), most_units).collect() == []
    with pytest.raises(ValueError):
        fim.apply_in_contexts(documents(spark, rows), 0)


@pytest.mark.parametrize(
    "options",
    [
        {"unit": "byte"},
        {"percent": 101},
        {"sentinels": Sentinels("<P>", "<P>", "<M>")},
        {"sentinels": Sentinels("", "<S>", "<M>")},
        {"sentinels": Sentinels("|p|", "|s|", "|m|")},
    ],
)
def test_rejects_invalid_or_irreversible_config(options):
    with pytest.raises(ValueError):
        FillInMiddle(**options)
