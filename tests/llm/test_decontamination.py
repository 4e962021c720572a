"""Benchmark leaks against a brute-force slide of every item over every document."""

import random

from gardien.llm import decontamination


def shingles(words):
    return {tuple(words[i:i + 5]): sum(map(len, words[i:i + 5])) for i in range(len(words) - 4)}


def best_similarity(text, item):
    """Largest weighted shingle similarity of the item with any window of its size."""
    words, wanted = (text or "").lower().split(), (item or "").lower().split()
    if len(wanted) < 5:
        return 0
    b, best = shingles(wanted), 0
    for start in range(len(words)):
        a = shingles(words[start:start + len(wanted)])
        both = sum(w for s, w in a.items() if s in b)
        best = max(best, both / (sum(a.values()) + sum(b.values()) - both))
    return best


def made_up_tables(spark):
    """Items hidden in prose, whole, edited or cut, and odd rows; all made up for the test."""
    rng = random.Random(12)
    vocabulary = [f"{a}{b}" for a in "ka lo mi ne su ta vo ri".split() for b in "ba ce do fi ga lu mo".split()]

    def prose(n):
        return rng.choices(vocabulary, k=n)

    items = [(i, " ".join(prose(rng.randint(5, 60)))) for i in range(25)] + [(90, "too short"), (91, None), (92, ""), (3, "again some other words here")]
    docs = [(1000, None), (1001, ""), (1002, "four words are few"), (None, items[0][1])]
    for i in range(160):
        words = items[rng.randrange(25)][1].split()
        for _ in range(rng.choice([0, 0, 0, 1, 2, 5])):
            words[rng.randrange(len(words))] = "changed"
        words = words[:len(words) - rng.choice([0, 0, 1, 9])]
        text = " \n".join([*prose(rng.randint(0, 50)), *words, *prose(rng.randint(0, 50))])
        docs.append((i, text.upper() if i % 9 == 0 else text))
    docs += [docs[10], (2000, " ".join(prose(30_000)) + " " + items[5][1])]
    return items, docs


def test_against_brute_force(spark):
    items, docs = made_up_tables(spark)
    benchmark = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, size int")
    documents = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, item_id int").repartition(4)
    found = decontamination.find_contamination(documents, benchmark).collect()
    got = {(r.doc_id, r.item_id): r.similarity for r in found}
    assert len(got) == len(found)
    want = {}
    for d, text in docs:
        for i, item in items:
            if d is not None and d < 2000:
                want[d, i] = max(want.get((d, i), 0), best_similarity(text, item))
    want[2000, 5] = 1.0
    assert all(abs(want[pair] - similarity) < 1e-9 or want[pair] >= similarity for pair, similarity in got.items())
    assert all(want[pair] >= 0.8 for pair in got)
    assert {pair for pair, similarity in want.items() if similarity >= 0.9} <= set(got)
    assert len(got) >= 0.95 * sum(similarity >= 0.8 for similarity in want.values())
    kept = decontamination.drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert kept.count() == sum(d not in {x for x, _ in got} for d, _ in docs)


def test_without_broadcasts(spark, monkeypatch):
    """Items too large to be shipped whole give the same matches."""
    items, docs = made_up_tables(spark)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    documents = spark.createDataFrame([*docs, (5, items[7][1])], "doc_id long, text string").repartition(4)
    found = sorted(decontamination.find_contamination(documents, benchmark).collect())
    monkeypatch.setattr(decontamination, "BROADCAST_ENTRIES", 0)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert sorted(decontamination.find_contamination(documents, benchmark).collect()) == found
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert (5, 7) in {(r.doc_id, r.item_id) for r in found}


def test_index_covers_the_radius(spark):
    """Two fingerprints within the radius agree in a block up to one bit."""
    rng = random.Random(1)
    for _ in range(3000):
        flipped = rng.sample(range(64), decontamination.RADIUS)
        assert min(sum(bit // 8 == block for bit in flipped) for block in range(8)) <= 1


def test_folder_and_empty_tables(spark, data_root):
    folder = str(data_root / "sf0.01")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(spark, folder).collect()}

    def squeeze(text):
        return " ".join((text or "").lower().split())

    docs = {r.doc_id: squeeze(r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    items = {r.item_id: squeeze(r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    whole = {(d, i) for d, text in docs.items() for i, item in items.items() if f" {item} " in f" {text} "}
    assert whole
    assert whole <= found
    docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    assert decontamination.find_contamination(docs.limit(0), benchmark).collect() == []
    assert decontamination.find_contamination(docs, benchmark.limit(0)).collect() == []
