import random

import pytest
import xxhash

from stockledger.llm.simhash_groups import _group_heads, _masks, fingerprint, simhash_groups


def groups_of(items, linked):
    parent = {item: item for item in items}

    def root(item):
        while parent[item] != item:
            item = parent[item]
        return item

    for a in items:
        for b in items:
            if b < a and linked(a, b):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {item: root(item) for item in items}


def test_some_mask_avoids_any_two_positions():
    for a in range(64):
        for b in range(64):
            assert any(not mask >> a & 1 and not mask >> b & 1 for mask in _masks(2))


def test_fingerprint_counts_bits_of_shingle_hashes():
    words = "The quick brown Fox jumps over the lazy dog É the quick brown fox".split()
    lowered = ["".join(c.lower() if c.isascii() else c for c in w) for w in words]
    hashes = [xxhash.xxh64_intdigest(" ".join(lowered[n : n + 3]).encode(), 42) for n in range(len(words) - 2)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert fingerprint(" ".join(words)) % (1 << 64) == expected
    assert fingerprint(None) == fingerprint(" \n") == 0
    assert fingerprint("Two words") % (1 << 64) == xxhash.xxh64_intdigest(b"two words", 42)


@pytest.mark.parametrize("radius", [1, 2])
def test_groups_equal_those_of_all_pairs(spark, radius):
    # One crowded neighbourhood with chains, and scattered fingerprints with a few neighbours.
    random.seed(radius)
    prints, start = set(), random.getrandbits(64)
    for _ in range(400):
        changed = start
        for bit in random.sample(range(0, 60, 5), random.choice((1, 2, 3))):
            changed ^= 1 << bit
        prints.add(changed)
    for _ in range(60):
        near = random.getrandbits(64)
        prints |= {near, near ^ 1 << random.randrange(64)}
    prints = sorted(prints)
    found = groups_of(range(len(prints)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= radius)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    heads = spark.createDataFrame([(p, n) for n, p in enumerate(signed)], "print long, head long")
    assert dict(_group_heads(heads, radius).collect()) == {p: found[n] for n, p in enumerate(signed)}


def test_odd_rows(odd_documents):
    rows = simhash_groups(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    blank = {(r.fingerprint, r.component_id) for r in rows if r.doc_id in (2, 3, 4)}
    assert blank == {("0" * 16, 2)}
    assert [r.component_id for r in rows if r.doc_id == 1] == [1, 1]
    assert simhash_groups(odd_documents.limit(0)).count() == 0
    with pytest.raises(ValueError):
        simhash_groups(odd_documents, radius=3)
