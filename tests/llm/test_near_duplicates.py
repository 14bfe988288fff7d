from collections import Counter

import pytest

from fairline.llm.chosen_path import ChosenPathConfig, build_leaf_buckets
from fairline.llm.components import connected_components
from fairline.llm.near_duplicates import (
    SimilarityJoin,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.helpers import collect_records, collect_sorted_tuples
from tests.llm.brute_force import compute_components_and_degrees
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_passed_through,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)


def numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


@pytest.mark.parametrize("small_bucket", [1000, 8])
def test_clusters_and_link_counts_match_brute_force(frame, small_bucket):
    """A low bucket limit forces multi-level splits, extra runs and tiling for the large cluster."""
    edge_cases = make_edge_case_rows()
    texts = [f"{generate_prose(1, 120)} {generate_prose(n, n % 25)}" for n in range(70)]
    texts += [generate_prose(2, 60)] * 40 + [
        generate_prose(2, 60).upper(),
        generate_prose(2, 60) + " more",
    ]
    texts += [
        f"{generate_prose(3, 30)} {generate_prose(200 + n, 30)}" for n in range(40)
    ]
    texts += [numbered_words("chain", 8 * n, 8 * n + 100) for n in range(12)]
    for n in range(15):
        # The second text shares 80 of the first's 100 shingles (exactly the threshold), the third 79.
        texts += [
            numbered_words(f"w{n}-", *bounds)
            for bounds in ((0, 104), (0, 84), (21, 104))
        ]
    texts += ["two words", "Two  words", "two other words", edge_cases[3][1][2000:]]
    rows = [(n, text, "ka", "web") for n, text in enumerate(texts)] + edge_cases
    docs = with_conflicting_columns(frame(DOCS_SCHEMA, rows), "class_id")
    actual = collect_records(
        cluster_near_duplicates(docs, ChosenPathConfig(small_bucket=small_bucket))
    )
    assert_passed_through(actual, rows)
    expected = compute_components_and_degrees(
        [(row["doc_id"], row["text"]) for row in actual]
    )
    assert [(row["class_id"], row["n_links"]) for row in actual] == expected


def test_deduplication_keeps_one_row_per_cluster(frame):
    edge_cases = make_edge_case_rows()
    canonical = (1, generate_prose(1, 90) + " more", "ka", "books")
    rows = [
        (2, generate_prose(1, 90), "ka", "web"),
        (*canonical[:3], "web"),
        canonical,
        *edge_cases,
    ]
    actual = collect_records(
        drop_near_duplicates(with_conflicting_columns(frame(DOCS_SCHEMA, rows)))
    )
    assert_passed_through(
        actual, [canonical, *[edge_cases[index] for index in (0, 3, 4, 5, 6, 8, 9)]]
    )


def test_spanning_links_recover_large_clusters_from_few_pairs(frame):
    """Two clusters fall just short of the similarity threshold; outliers join the first by single links."""
    first = numbered_words("w", 0, 104)
    second = numbered_words("w", 12, 116)
    texts = [f"{first} {numbered_words(f'a{n}-', 0, 4)}" for n in range(300)]
    texts += [
        f"{numbered_words(f'b{n}-', 0, 25)} {texts[n]}" for n in range(0, 300, 20)
    ]
    texts += [f"{second} c{n}" for n in range(60)]
    rows = list(enumerate(texts))
    similarity_join = SimilarityJoin(
        frame("doc_id long, text string", rows), ChosenPathConfig(small_bucket=25)
    )
    actual = collect_records(similarity_join.classes(similarity_join.spanning_links()))
    class_ids, n_links = zip(*compute_components_and_degrees(rows))
    assert Counter(class_ids) == {0: 315, 315: 60}
    assert Counter(row["leader"]["doc_id"] for row in actual) == Counter(class_ids)
    assert sum(row["n_links"] for row in actual) < sum(n_links) / 3


def test_empty_input_returns_no_rows(frame):
    assert collect_records(cluster_near_duplicates(frame(DOCS_SCHEMA, []))) == []


def test_required_runs_increase_with_depth_and_recall():
    config = ChosenPathConfig()
    assert (
        ChosenPathConfig(recall=0.9).runs_needed(3)
        < config.runs_needed(3)
        < config.runs_needed(6)
    )
    assert config.recall_after(1, 1) == pytest.approx(
        0.75 * 0.8 + 0.25 * 0.96, abs=0.001
    )
    assert ChosenPathConfig(threshold=1).runs_needed(5) == 1


@pytest.mark.parametrize("n_sets", [4, 5, 9])
def test_identical_sketches_share_a_bucket_even_above_the_size_limit(frame, n_sets):
    config = ChosenPathConfig(threshold=1, small_bucket=4)
    sketch_rows = [(n, [7] * config.sketch_size, 1) for n in range(n_sets)]
    leaves = build_leaf_buckets(
        frame("id long, sketch array<int>, n_shingles long", sketch_rows), config
    )
    assert list(Counter(row["bucket"] for row in collect_records(leaves)).values()) == [
        n_sets
    ]


def test_connected_components_of_shuffled_chain_and_star_graphs(frame):
    chain = [number * 7 % 20 for number in range(20)]
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(200, leaf) for leaf in range(100, 150)] * 2
    actual = collect_sorted_tuples(
        connected_components(frame("id long, root long", edges))
    )
    assert actual == [(n, 0) for n in range(1, 20)] + [
        (n, 100) for n in (*range(101, 150), 200)
    ]
