"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random

import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from tests.llm.support import (
    create_documents_df,
    edge_case_documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_sorted_rows
from tillmark.llm import queries, simhash
from tillmark.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1) if words else 0)
    ]
    bits = "".join(f"{xxh64_intdigest(shingle, 42):064b}" for shingle in shingles)
    return int(
        "".join(
            "01"[2 * bits[bit::64].count("1") > len(shingles)] for bit in range(64)
        ),
        2,
    )


def partition(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_edges(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (a ^ b).bit_count() <= max_distance
    ]


def reference_groups(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = partition(fingerprints, brute_force_edges(fingerprints, 4))
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other in doc_fingerprints
            if other in components[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def test_query_matches_reference_on_sample_corpus(spark, corpus_dir):
    groups = reference_groups(
        read_sample_rows(corpus_dir, "documents", "doc_id", "text")
    )
    assert_rows(
        queries.simhash_groups(spark, corpus_dir),
        [
            (doc_id, f"{fingerprint:016x}", keep_id)
            for doc_id, fingerprint, keep_id in groups
        ],
    )


def test_short_text_is_one_shingle_with_ascii_only_lowercasing(spark):
    docs = create_documents_df(spark, [(1, " ÉCOLE\x0b\tNo\xa01 ")])
    actual, expected = docs.select(
        simhash.simhash("text"), xxhash64(lit("École no\xa01"))
    ).first()
    assert actual == expected


@pytest.mark.parametrize("distance", [1, 4, 5])
def test_connected_components_match_brute_force_with_skewed_blocks(
    spark, monkeypatch, distance
):
    monkeypatch.setattr(simhash, "_BLOCK_FINGERPRINTS", 20)
    rng = random.Random(distance)

    def flip_random_bits(fingerprint, num_bits, positions=range(64)):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    centres = [rng.getrandbits(64) for _ in range(300)]
    fingerprints = {
        *centres,
        *(
            flip_random_bits(centre, distance + n % 2)
            for n, centre in enumerate(centres)
        ),
    }
    fingerprints |= {
        flip_random_bits(centres[0], rng.randint(1, 7), range(0, 64, 3))
        for _ in range(500)
    }
    signed_rows = [
        ((fingerprint + 2**63) % 2**64 - 2**63,) for fingerprint in fingerprints
    ]
    edges = build_fingerprint_edges(
        spark.createDataFrame(signed_rows, "fingerprint long"), distance
    ).collect()
    components = partition(fingerprints, [(a % 2**64, b % 2**64) for a, b in edges])
    assert components == partition(
        fingerprints, brute_force_edges(fingerprints, distance)
    )


@pytest.mark.usefixtures("no_broadcast")
def test_groups_edge_case_rows_and_keeps_one_per_group(spark):
    rows = edge_case_documents() + [
        (100 + n, f"{generate_text(30, 1500)} ending {n}") for n in range(20)
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    expected = list(reference_groups(rows))
    assert [keep_id for _, _, keep_id in expected[-20:]] == [100] * 20
    assert_rows(
        [
            (doc_id, fingerprint % 2**64, keep_id)
            for doc_id, fingerprint, keep_id in find_near_duplicate_groups(
                docs
            ).collect()
        ],
        expected,
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    canonical_rows = {
        row for row, (doc_id, _, keep_id) in zip(rows, expected) if doc_id == keep_id
    }
    assert_rows(
        collect_sorted_rows(deduplicated_df, "doc_id", "text"), list(canonical_rows)
    )


def test_empty_table(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []
