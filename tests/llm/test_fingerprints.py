"""I-Match fingerprints: equal for equal texts, close for edited ones, far for others."""

import math
import random
import re
import struct

import xxhash

from threatlake.llm import fingerprints as imatch


def test_likeness_follows_the_text(spark):
    draw = random.Random(6)
    words = [f"term{k}" for k in range(3000)]
    texts = [" ".join(draw.choices(words, k=150)) for _ in range(80)]
    edited = [" ".join([*t.split()[:-15], *draw.choices(words, k=15)]) for t in texts]
    rows = [(k, t, e, "old") for k, (t, e) in enumerate(zip(texts, edited, strict=True))]
    rows += [(100, None, "", "old"), (101, "", None, "old"), (102, texts[0], texts[0].upper(), "old")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, edited string, fingerprint string")
    known = imatch.lexicon(frame)
    marked = imatch.fingerprints(imatch.fingerprints(frame, known), known, "edited", "other")
    found = {r.doc_id: r for r in marked.withColumn("near", imatch.likeness("fingerprint", "other")).collect()}
    assert found[100].fingerprint == found[101].fingerprint == found[101].other
    assert found[102].fingerprint == found[0].fingerprint and found[102].near == 1
    assert sum(found[k].near for k in range(80)) / 80 > 0.6
    unlike = [a == b for k in range(79) for a, b in zip(
        found[k].fingerprint.split("-"), found[k + 1].fingerprint.split("-"), strict=True)]
    assert sum(unlike) / len(unlike) < 0.1


def test_no_documents(spark):
    nothing = spark.createDataFrame([], "doc_id bigint, text string")
    assert imatch.fingerprints(nothing, imatch.lexicon(nothing)).count() == 0


def hashed(data, seed=42):
    return xxhash.xxh64_intdigest(data, seed % 2 ** 64)


def signed(number):
    return number - 2 ** 64 if number >> 63 else number


def plain_terms(text):
    return sorted({signed(hashed(w.encode())) for w in re.findall("[a-z0-9]+", text)})


def plain_fingerprint(text, known):
    """The fingerprint worked out term by term, with ``known`` as a set of terms."""
    own = [t for t in plain_terms(text) if t in known] or plain_terms(text)
    parts = []
    for lexicon in range(imatch.LEXICONS):
        draws = [hashed(struct.pack("<i", lexicon), hashed(struct.pack("<q", t))) >> 20 for t in own]
        bound = 2 ** (math.floor(math.log2(min(draws) + 0.5)) + 1)
        total = 42
        for draw in draws:
            if draw < bound:
                total = hashed(struct.pack("<q", draw), total)
        parts.append(f"{total:X}"[-8:])
    return "-".join(parts)


def test_fingerprints_match_plain_i_match(spark):
    draw = random.Random(8)
    texts = [" ".join(f"t{int(draw.paretovariate(0.6))}" for _ in range(draw.randrange(1, 60))) for _ in range(120)]
    frame = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id int, text string")
    counts = {}
    for text in texts:
        for term in plain_terms(text):
            counts[term] = counts.get(term, 0) + 1
    known = {t for t, n in counts.items() if 2 <= n <= 0.3 * len(texts)}
    found = imatch.fingerprints(frame, imatch.lexicon(frame, band=(0.00001, 0.3)))
    assert [r.fingerprint for r in found.orderBy("doc_id").collect()] == [plain_fingerprint(t, known) for t in texts]


def test_terms_that_occur_once_stay_out_however_many_there_are(spark):
    shared = [f"shared{k}" for k in range(50)]
    texts = [(k, " ".join([*(f"only{k}n{n}" for n in range(1500)), shared[k % 50]])) for k in range(200)]
    frame = spark.createDataFrame(texts, "doc_id int, text string")
    known = imatch.lexicon(frame)
    rows = frame.select("doc_id", imatch.F.explode(imatch.terms(frame.text)).alias("term")).where(
        known.holds(imatch.F.col("term"))).groupBy("doc_id").count().collect()
    assert len(rows) == 200 and {r["count"] for r in rows} == {1}
