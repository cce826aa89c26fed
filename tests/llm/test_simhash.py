"""SimHash groups against a brute-force version on small rows."""

import random

import pytest
import xxhash

from threatlake.llm import simhash


def slow_fingerprint(text):
    words = [w for w in (text or "").encode().lower().replace(b"\x0b", b" ").split() if w]
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def slow_groups(prints, radius):
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sorted(prints):
        for j in sorted(prints):
            if i < j and (prints[i] ^ prints[j]).bit_count() <= radius:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: find(i) for i in prints}


def texts():
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(draw.choices(words, k=200)) for _ in range(12)]
    rows = [None, "", " \t ", "one", "One two", "ÀB c d e", "x " * 3000]
    for text in base:
        rows += [text, text.upper(), text + " tail"]
        for _ in range(4):
            changed = text.split()
            changed[draw.randrange(200)] = "edit"
            rows.append("\n".join(changed))
    return dict(enumerate(rows))


def test_fingerprints_match_the_definition():
    for text in texts().values():
        assert simhash.fingerprint(text) % (1 << 64) == slow_fingerprint(text)


@pytest.mark.parametrize("radius", [1, 4])
def test_masks_cover_every_set_of_places(radius):
    draw = random.Random(1)
    masks = simhash.covering_masks(range(64), radius)
    for _ in range(3000):
        changed = sum(1 << p for p in draw.sample(range(64), radius))
        assert any(mask & changed == 0 for mask in masks)


def test_groups_match_brute_force(spark):
    rows = texts()
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in rows.items()],
                                  "doc_id bigint, text string, fingerprint string, mask int")
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(frame).collect()}
    assert found == slow_groups({i: slow_fingerprint(t) for i, t in rows.items()}, 4)


@pytest.mark.parametrize("limit", [3, 2000])
def test_crowded_groups_are_divided_without_losing_links(spark, limit):
    draw = random.Random(5)
    prints = {}
    for seed in (0, draw.getrandbits(64)):
        for _ in range(60):
            flips = sum(1 << p for p in draw.sample(range(64), draw.randrange(6)))
            prints.setdefault(seed ^ flips, len(prints))
    frame = spark.createDataFrame([(i, simhash.signed(p)) for p, i in prints.items()],
                                  "node bigint, fingerprint bigint")
    links = simhash.near_links(frame, group_limit=limit)
    groups = {r.node: r.component for r in simhash.connected_components(links).collect()}
    expected = slow_groups({i: p for p, i in prints.items()}, 4)
    assert {i: groups.get(i, i) for i in expected} == expected


def test_no_documents(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
