import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetgauge.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from fleetgauge.llm.partenum import PartEnum
from tests.comparison import collect_sorted_tuples
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def brute_force(rows: list[tuple], width: int, percent: int) -> list[tuple]:
    """Return each row's ID, shingle count, component ID and link count by comparing all pairs."""

    def get_shingles(text):
        words = [word.encode().lower() for word in split_words(text)]
        return (
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, 1))
            }
            if words
            else set()
        )

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text, *_ in rows]
    components = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    link_counts = Counter()
    candidates = [
        (index, doc_id, shingles)
        for index, (doc_id, shingles) in enumerate(shingle_sets)
        if shingles and doc_id is not None
    ]
    for (left_index, left_id, left_set), (
        right_index,
        right_id,
        right_set,
    ) in combinations(candidates, 2):
        overlap = len(left_set & right_set)
        if 100 * overlap >= percent * (len(left_set) + len(right_set) - overlap):
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
            link_counts.update([left_index, right_index])
    return [
        (doc_id, len(shingles), min(components[doc_id]), link_counts[index])
        for index, (doc_id, shingles) in enumerate(shingle_sets)
    ]


def families(seed: int) -> list[tuple]:
    """Generate near-duplicates above and below any threshold, including edit chains, short texts and shared boilerplate."""
    rng, texts = random.Random(seed), []
    for text_seed, length in enumerate((1, 2, 4, 7, 12, 25, 40, 60, 90, 140, 300)):
        versions = [generate_text(text_seed, length).split()]
        for _ in range(25):
            words = list(rng.choice(versions))
            for _ in range(rng.randint(0, 1 + length // 40)):
                position = rng.randint(0, len(words))
                words[position : position + rng.randint(0, 2)] = (
                    generate_text(rng.random(), rng.randint(0, 2)).upper().split()
                )
            versions.append(words)
        texts += map(" ".join, versions)
    texts += [
        f"{generate_text(50, 60)} {generate_text(60 + i, i // 2)}" for i in range(40)
    ]
    return list(enumerate(rng.sample(texts, len(texts))))


@pytest.mark.parametrize(
    ("width", "percent", "block_shingles", "count_links"),
    [
        (3, 90, 1 << 18, False),
        (5, 80, 1_000, False),
        (1, 50, 3_000, True),
        (3, 80, 1_000, True),
    ],
)
def test_components_and_links_match_brute_force(
    spark, as_if_large, width, percent, block_shingles, count_links
):
    rows = (
        families(percent)
        + make_edge_case_rows()
        + [
            (950, generate_text(907, 31, "fr")),
            (951, generate_text(908, 30, "de").upper()),
        ]
    )
    rows += [
        (952, generate_text(906, 41)),
        (953, generate_text(953, 50)),
        (953, generate_text(953, 51)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    groups_df = find_near_duplicate_groups(
        docs, width, percent, block_shingles, count_links=count_links
    )
    groups_df = groups_df.drop("component_size", "row_key")
    assert Counter(collect_sorted_tuples(groups_df)) == Counter(
        row[: 3 + count_links] for row in brute_force(rows, width, percent)
    )


@pytest.mark.parametrize(
    "scheme",
    [PartEnum(90), PartEnum(80), PartEnum(50, parts=5, left_out=2), PartEnum(100)],
)
def test_sets_at_threshold_share_more_signatures_than_can_be_pruned(spark, scheme):
    rng, cases = np.random.default_rng(0), []
    for union_size in [*range(1, 200), 1_000, 5_000]:
        features = rng.integers(0, 2**64, union_size, np.uint64)
        overlap = -(-union_size * scheme.percent // 100)
        for small_only_count in {0, (union_size - overlap) // 2}:
            small_set, large_set = (
                features[: small_only_count + overlap],
                features[small_only_count:],
            )
            band = max(scheme.bands(len(small_set)))
            assert band in scheme.bands(len(large_set))
            shared_signatures = np.intersect1d(
                scheme.signatures(small_set, band), scheme.signatures(large_set, band)
            )
            cases += [
                (len(feature_set), band, len(shared_signatures))
                for feature_set in (small_set, large_set)
            ]
    cases_df = spark.createDataFrame(cases, "size long, band int, shared int")
    assert cases_df.filter(
        F.col("shared")
        <= F.greatest(scheme.spare(F.col("size"), F.col("band")), F.lit(0))
    ).isEmpty()


def test_drop_near_duplicates_keeps_min_id_of_chain_and_all_columns(spark):
    words = generate_text(1, 200).split()
    chain = [(30 - step, " ".join(words[9 * step :][:104])) for step in range(5)]
    docs = with_conflicting_columns(
        documents(spark, [*chain, chain[-1], (1, None), (2, ""), (None, chain[0][1])])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (None,),
        (1,),
        (2,),
        (26,),
    ]


def test_handles_empty_input(no_docs):
    assert find_near_duplicate_groups(no_docs, count_links=True).count() == 0
