"""Personal data against the plain patterns in Python, and disclosing terms on small corpora."""

import hashlib
import math
import random
import re
from collections import defaultdict

from gardien.llm import personal_data

KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def expected(text):
    """Spans of the plain patterns, with the checks that each kind needs."""
    found = []
    for order, (kind, pattern) in enumerate(KINDS.items()):
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            valid = {
                "email": True,
                "ip": all(int(part) <= 255 for part in match[0].split(".")) if kind == "ip" else False,
                "card": 14 <= len(digits) <= 19 and luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if valid:
                found.append((match.start(), order, f"{kind}:{match.start()}:{match.end()}"))
    return [span for *_, span in sorted(found)]


def made_up_texts():
    """Identifiers and near misses made up for the test."""
    rng = random.Random(4)
    parts = [
        "a@b.c", "x_@e.f@g.h", "é@mail.de", "1.2.3.4", "1.2.3.4.5.6.7.8", "300.1.1.1", "007.08.0.255", "4111 1111 1111 1111",
        "4111-1111-1111-1112", "79927398713", "+1 (017) 555-7713", "+33.1.22.33.44.55", "+12", "🙂", "@", ".", "-", " ", "\n", "12 34",
        "49927398716000", "+49 4111 1111 1111 1111", "%+a.b@c-d.e-f.", "0" * 60 + "1.1.1.1",
    ]
    made = ["".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(400)]
    return [None, "", "plain words", "a@" + "b." * 5000 + "c", "7" * 20_000, "x" * 30_000 + "@", *made]


def test_base_spans_equal_the_plain_patterns(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i if i % 6 else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, a string").repartition(3)
    rows = personal_data.find_personal_data(docs).select("doc_id", personal_data.span_list("base").alias("base")).collect()
    want = [(i if i % 6 else -1, ",".join(expected(t))) for i, t in enumerate(texts)]
    assert sorted((r.doc_id or -1, r.base) for r in rows) == sorted(want)


def made_up_corpus(spark):
    """Letters of one made-up person in several texts, among texts about the weather."""
    rows = [(i, f"Letter {i}\nPlease write to Quillon at q.x{0}@mail.example about the weather") for i in range(5)]
    rows += [(100 + i, f"about the weather in week {i}, please write") for i in range(40)]
    rows += [(300 + i, f"Letter {i} to read at home") for i in range(40)]
    rows += [(200, "Only QUILLON knows the weather"), (201, None)]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_terms_that_give_an_identifier_away(spark):
    docs = made_up_corpus(spark)
    assert [r.term for r in personal_data.disclosing_terms(docs, min_disclosure=0.8).collect()] == ["quillon"]
    clean = {r.doc_id: r.text for r in personal_data.sanitise(docs.where("doc_id <> 200")).collect()}
    assert clean[3] == "Letter 3\nPlease write to [TERM] at [EMAIL] about the weather"
    assert clean[100] == "about the weather in week 0, please write"
    assert clean[201] is None


def terms_of_made_up_text(spark, *texts):
    """Disclosing terms of made-up texts among texts of common words."""
    rows = [f"You may write or call the office of our firm in week {i}" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate([*rows, *texts])), "doc_id long, text string")
    return {r.term for r in personal_data.disclosing_terms(docs).collect()}


def test_rare_word_beside_a_single_address_stays(spark):
    assert terms_of_made_up_text(spark, "You may call Quillon, q7@mail.example, in week 7") == set()


def test_word_that_keeps_meeting_an_address(spark):
    letters = [f"You may call Quillon, q7@mail.example, in week {i}" for i in range(4)]
    assert terms_of_made_up_text(spark, *letters[:3]) == set()
    assert terms_of_made_up_text(spark, *letters) == {"quillon"}


def test_name_that_is_part_of_the_address(spark):
    text = "You may write Anna Svensson <anna.svensson@mail.example> in week 7"
    assert terms_of_made_up_text(spark, text) == {"anna", "svensson"}
    docs = spark.createDataFrame([(i, "You may write in week 7") for i in range(60)] + [(60, text)], "doc_id long, text string")
    clean = personal_data.sanitise(docs).where("doc_id = 60").first().text
    assert clean == "You may write [TERM] [TERM] <[EMAIL]> in week 7"


def test_name_on_another_line(spark):
    text = "Quillon\nweek 7\n\nquillon-brambley_farley@mail.example\nyou may call\nBrambley" + " or call" * 40 + " Farley"
    assert terms_of_made_up_text(spark, text) == {"quillon", "brambley"}


def test_short_names(spark):
    texts = [f"You may call Kim Wu or 李娜 in week {i}: q7@mail.example" for i in range(5)]
    assert terms_of_made_up_text(spark, *texts) == {"kim", "wu", "李娜"}


def expected_terms(texts, threshold):
    """Disclosing terms by counting every pair of an identifier and a term."""
    texts = set(texts)
    beside, holders, having = defaultdict(set), defaultdict(set), defaultdict(set)
    for text in texts:
        blanked = re.sub(KINDS["email"], lambda m: " " * len(m[0]), text)
        words = [(m.start(), m.end(), m[0].lower()) for m in re.finditer(r"[^\W\d_]+", blanked)]
        for *_, word in words:
            holders[word].add(text)
        for span in expected(text):
            start, end = map(int, span.split(":")[1:])
            having[text[start:end]].add(text)
            for first, last, word in words:
                if first > max(start - 200, -1) and last < min(end + 200, len(text) + 1):
                    beside[text[start:end], word].add(text)
    found = {}
    for (identifier, word), both in beside.items():
        n, own = len(texts) + 1, len(having[identifier])
        local = re.findall(r"[^\W\d_]+", identifier.split("@")[0].lower()) if "@" in identifier else []
        share = math.log(n * len(both) / (own * len(holders[word]))) / math.log(n / own)
        found[word] = max(found.get(word, 0), share * (1 if word in local else 1 - 0.5 ** len(both)))
    return {word: share for word, share in found.items() if share >= threshold}


def test_terms_equal_brute_force(spark):
    """Addresses, numbers and names made up for the test, in long and short texts."""
    rng = random.Random(21)
    names = [a + b for a in "quil bram far wen tor".split() for b in "lon bley mer dis".split()]
    common = "you may write or call the office of our firm on monday".split()
    texts = [""]
    for _ in range(300):
        words = rng.choices(common, k=rng.choice([5, 30, 400]))
        for _ in range(rng.choice([0, 0, 1, 2])):
            name = rng.choice(names)
            identifier = rng.choice([f"{name}.{rng.randrange(3)}@mail.example", f"10.0.0.{names.index(name)}", "+1 (017) 555-7713"])
            at = rng.randrange(len(words))
            words[at:at] = [name.title(), *rng.choices(common, k=rng.choice([0, 3, 60])), identifier]
        texts.append(" ".join(words))
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[5]), (7, None)], "doc_id long, text string").repartition(3)
    for threshold in (0.5, 0.9):
        want = expected_terms(texts, threshold)
        got = {r.term: r.disclosure for r in personal_data.disclosing_terms(docs, threshold).collect()}
        assert want.keys() == got.keys()
        assert all(abs(got[term] - share) < 1e-9 for term, share in want.items())
    assert expected_terms(texts, 0.5)


def test_text_of_many_numbers(spark):
    """A long table of numbers, with one address at its end; made up for the test."""
    text = " ".join(str(10 + i) for i in range(400_000)) + " q7@mail.example"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = personal_data.find_personal_data(docs).select(personal_data.span_list("spans").alias("spans")).first().spans
    assert spans == f"email:{len(text) - 15}:{len(text)}"


def test_folder_and_empty_table(spark, data_root):
    folder = str(data_root / "sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = personal_data.personal_data_spans(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = expected(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s.startswith(kind) for s in want) for kind in KINDS]
        assert set(want) <= set(row.spans.split(",")) | {""}
    assert personal_data.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
