import random
import re

import numpy as np
import pytest
import xxhash

from emberledger.llm import simhash
from emberledger.llm.neighbours import UnionFind
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    reference_component_ids,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df, rows


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(code):
    return code - (code >> 63 << 64)


def reference_clusters(ids, fingerprints, max_distance=4):
    component_ids = reference_component_ids(
        ids,
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance,
    )
    return list(zip(ids, map(signed, fingerprints), component_ids))


def test_edge_case_fingerprints_and_clusters_match_reference(spark):
    long_text = prose(1, 40_000)
    records = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "ONE two", "a b c d e", long_text, f"{long_text} more"]
        )
    ]
    records += [(3, "one"), (None, "ONE"), (3, "z")]
    result = simhash.cluster_near_duplicates(
        with_conflicting_columns(
            create_df(spark, DOCUMENT_SCHEMA, records), "fingerprint", "id", "node"
        )
    )
    assert_rows(
        result,
        reference_clusters(
            [row[0] for row in records], [plain_fingerprint(row[1]) for row in records]
        ),
    )


@pytest.mark.parametrize(
    ("distance", "segments", "tile_rows"),
    [(4, None, 8192), (4, 2, 16), (6, 3, 40), (0, 3, 8192)],
)
def test_clusters_match_reference_across_segment_and_tile_settings(
    spark, distance, segments, tile_rows
):
    rng = random.Random(distance)

    def flip_random_bits(code, n_bits):
        return code ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    fingerprints = [rng.getrandbits(64) for _ in range(400)]
    fingerprints += [
        flip_random_bits(code, distance + rng.randint(0, 1)) for code in fingerprints
    ]
    fingerprints += [
        flip_random_bits(fingerprints[0], rng.randint(0, 5)) for _ in range(400)
    ]
    for _ in range(20):
        fingerprints.append(flip_random_bits(fingerprints[-1], distance))
    ids = rng.sample(range(10**6), len(fingerprints))
    fingerprints_df = create_df(
        spark, "id long, fingerprint long", list(zip(ids, map(signed, fingerprints)))
    )
    assert_rows(
        simhash.cluster_fingerprints(fingerprints_df, distance, segments, tile_rows),
        reference_clusters(ids, fingerprints, distance),
    )


def test_dense_clusters_in_same_bucket_keep_border_points_and_do_not_merge(spark):
    rng = random.Random(1)
    centres = [0] * 1200 + [0xFFF << 52] * 600
    fingerprints = [
        centre ^ sum(1 << bit for bit in range(32, 52) if rng.random() < 0.2)
        for centre in centres
    ]
    fingerprints += [
        code ^ sum(1 << bit for bit in rng.sample(range(22, 64), rng.randint(4, 5)))
        for code in fingerprints[::4]
    ]
    ids = rng.sample(range(10**6), len(fingerprints))
    fingerprints_df = create_df(
        spark, "id long, fingerprint long", list(zip(ids, map(signed, fingerprints)))
    )
    assert_rows(
        simhash.cluster_fingerprints(fingerprints_df),
        reference_clusters(ids, fingerprints),
    )


@pytest.mark.parametrize("all_close", [True, False])
def test_candidate_pairs_are_skipped_only_when_already_connected(all_close):
    members, n_pairs = np.arange(3000), 0
    union_find = UnionFind(len(members))
    for left, right in simhash._iter_candidate_pairs(
        members, members, np.zeros_like(members), 0, union_find
    ):
        n_pairs += len(left)
        if all_close:
            union_find.link(left, right)
    if all_close:
        assert n_pairs < len(members) ** 2 / 8 and not union_find.roots.any()
    else:
        assert n_pairs == len(members) ** 2


def test_deduplication_keeps_one_row_per_cluster(spark):
    records = [
        (5, prose(1)),
        (2, prose(1).upper()),
        (2, prose(1).upper()),
        (None, prose(1)),
        (2, prose(2)),
        (None, None),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        with_conflicting_columns(
            create_df(spark, DOCUMENT_SCHEMA, records), "_document", "component_id"
        )
    )
    expected = [(2, prose(1).upper()), (2, prose(2)), (None, None)]
    assert_rows(deduplicated_df, [(*row, "clash", "clash") for row in expected])


def test_handles_empty_input(spark):
    assert (
        rows(simhash.cluster_near_duplicates(create_df(spark, DOCUMENT_SCHEMA, [])))
        == []
    )


def test_clusters_match_reference_on_sample_data(spark, sample_dir):
    ids, texts = zip(
        *rows(spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text")
    )
    clusters = reference_clusters(ids, list(map(plain_fingerprint, texts)))
    expected = [
        (doc_id, f"{code % 2**64:016x}", component_id)
        for doc_id, code, component_id in clusters
    ]
    assert_rows(simhash.document_classes(spark, sample_dir), expected)
