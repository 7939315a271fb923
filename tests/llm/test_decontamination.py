"""Test that spaced-seed matching finds exactly the overlaps within the substitution limit."""

import random
from itertools import combinations

import pytest

from orderflow.llm.corpus import read_table
from orderflow.llm.decontamination import OverlapRule, find_contamination
from orderflow.llm.queries import benchmark_overlaps
from tests.llm.support import EDGE_CASE_TEXTS, generate_random_words, table
from tests.support import values

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(words, items, rule):
    matches = {}
    for item_id, item in enumerate(items):
        length = min(len(item), rule.span)
        max_substitutions = (
            rule.substitutions if length == rule.span else min(rule.substitutions, 1)
        )
        for start in range(len(words) - length + 1 if length >= rule.min_words else 0):
            for item_offset in range(len(item) - length + 1):
                pairs = zip(words[start : start + length], item[item_offset:])
                if (
                    sum(doc_word != item_word for doc_word, item_word in pairs)
                    <= max_substitutions
                ):
                    matches.setdefault(range(start, start + length), item_id)
    return bool(matches), len(set().union(*matches)), sorted(set(matches.values()))


def test_matches_with_at_most_two_substitutions(spark):
    item = generate_random_words(0, 13)
    substitutions = [
        indices for count in range(4) for indices in combinations(range(13), count)
    ]
    texts = [
        " ".join("other" if n in indices else w for n, w in enumerate(item))
        for indices in substitutions
    ]
    result = find_contamination(
        table(spark, enumerate(texts)),
        table(spark, [(7, " ".join(item))], ITEMS_SCHEMA),
    )
    assert [row[1] for row in values(result)] == [
        len(indices) <= 2 for indices in substitutions
    ]


def test_short_item_matches_with_at_most_one_substitution(spark):
    items = [generate_random_words(length, length) for length in range(8, 13)]
    cases = [
        (
            " ".join("other" if n in indices else w for n, w in enumerate(item)),
            count <= 1,
        )
        for item in items
        for count in range(3)
        for indices in combinations(range(len(item)), count)
    ]
    docs = table(spark, enumerate(text for text, _ in cases))
    result = find_contamination(
        docs, table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    )
    assert [row[1] for row in values(result)] == [expected for _, expected in cases]


def test_warns_on_items_below_min_words(spark):
    rows = [
        (0, None),
        *(
            (length, " ".join(generate_random_words(length, length)))
            for length in (1, 7, 8)
        ),
    ]
    with pytest.warns(UserWarning, match="under 8 words: 3$"):
        find_contamination(table(spark, rows), table(spark, rows, ITEMS_SCHEMA))


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize(
    "rule", [OverlapRule(), OverlapRule(9, 1, 6), OverlapRule(7, 0, 7)]
)
def test_overlaps_match_brute_force(spark, rule):
    rng = random.Random(rule.span)
    items = [rng.choices("abc", k=length) for length in (0, 3, 7, 8, 9, 13, 20, 30, 30)]
    texts = [
        rng.choices("abc", k=rng.randint(0, 40)) + rng.choice(items)[n % 3 :]
        for n in range(80)
    ]
    docs, benchmark = (
        table(spark, enumerate(map(" ".join, rows)), schema)
        for rows, schema in ((texts, "doc_id long, text string"), (items, ITEMS_SCHEMA))
    )
    expected = [
        (n, *brute_force_contamination(words, items, rule))
        for n, words in enumerate(texts)
    ]
    assert values(find_contamination(docs, benchmark, rule)) == expected


def test_matches_ignore_case_and_punctuation_and_do_not_span_documents(spark):
    item = generate_random_words(0, 14)
    obfuscated = (
        " ".join(generate_random_words(1, 50_000))
        + " “"
        + ",\n".join(item).upper()
        + "”"
    )
    rows = [(None, obfuscated), (1, obfuscated), (1, obfuscated)]
    rows += [
        (2, " ".join(item[:7])),
        (3, " ".join(item[7:])),
        *enumerate(EDGE_CASE_TEXTS, 4),
    ]
    benchmark = table(
        spark, [(None, " ".join(item)), *enumerate(EDGE_CASE_TEXTS)], ITEMS_SCHEMA
    )
    result = values(find_contamination(table(spark, rows), benchmark))
    assert [row[1:] for row in result] == [(True, 14, [])] * 3 + [(False, 0, [])] * (
        len(rows) - 3
    )


def test_empty_tables_have_no_overlaps(spark):
    rows = [(1, " ".join(generate_random_words(0, 20)))]
    without_items = find_contamination(
        table(spark, rows), table(spark, [], ITEMS_SCHEMA)
    )
    assert values(without_items) == [(1, False, 0, [])]
    assert (
        find_contamination(table(spark, []), table(spark, rows, ITEMS_SCHEMA)).collect()
        == []
    )


def test_flags_all_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = values(read_table(spark, sample_dir, "benchmark"), "text")
    docs = values(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    verbatim_ids = {
        doc_id for doc_id, text in docs if any(item in text for item in items)
    }
    flagged_ids = set(
        values(benchmark_overlaps(spark, sample_dir).filter("contaminated"), "doc_id")
    )
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.3 * len(verbatim_ids)
    )
