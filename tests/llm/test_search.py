"""Operators that find things in texts, against plain Python over the same rows."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from serprank.llm import decontamination, lines, near_duplicates, personal_data
from tests.llm.corpus import SCHEMA, TERM, WORD, folded, near_copies, odd_texts, rows, sentence


def components(ids, linked):
    top = {i: i for i in ids}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for a, b in linked:
        a, b = find(a), find(b)
        top[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_near_duplicate_groups_match_all_pairs(spark):
    texts = near_copies(random.Random(1), 25, 6) + odd_texts()
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.grouped(docs).collect()}
    sets = {}
    for i, text in enumerate(texts):
        w = WORD.findall(folded(text))
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    top = components(sets, linked)
    assert linked and got == {i: (len(s), top[i]) for i, s in sets.items()}


def test_large_group_of_near_copies_stays_together(spark):
    # Each copy changes one word, so copies differ from each other in two places.
    rng = random.Random(2)
    words = sentence(rng, 120).split(" ")
    texts = [" ".join(words[:k] + [f"changed{k}"] + words[k + 1 :]) for k in range(100)] + [sentence(rng, 120) for _ in range(20)]
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    got = {r.doc_id: r.component_id for r in near_duplicates.grouped(docs).collect()}
    assert got == {i: 0 if i < 100 else i for i in range(120)}
    assert sorted(r.doc_id for r in near_duplicates.distinct_documents(docs).collect()) == [0, *range(100, 120)]


def test_near_duplicates_of_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.grouped(empty).count() == 0
    assert near_duplicates.distinct_documents(empty).columns == empty.columns
    row = (None, "a b c d e f g", None, None, None, None, None)
    twice = spark.createDataFrame([row, row, (5, *row[1:])], SCHEMA)
    assert {r.component_id for r in near_duplicates.grouped(twice).collect()} == {5}
    assert [r.doc_id for r in near_duplicates.distinct_documents(twice).collect()] == [5]


def test_different_texts_with_missing_or_equal_ids_all_stay(spark):
    rng = random.Random(7)
    texts = [sentence(rng, 40) for _ in range(8)]
    ids = [None, None, None, 3, 3, 3, 4, None]
    docs = [(i, t, None, None, None, None, None) for i, t in zip(ids, texts, strict=True)]
    copies = [(None, texts[0] + "\n", *docs[0][2:]), (9, texts[3] + "\n", *docs[0][2:])]
    kept = near_duplicates.distinct_documents(spark.createDataFrame(docs + copies, SCHEMA)).collect()
    assert sorted(r.text.strip() for r in kept) == sorted(texts)
    assert sorted(r.doc_id or 0 for r in kept) == sorted(i or 0 for i in ids)


def benchmark_hits(texts, items):
    windows = {}
    for item, text in items:
        w = TERM.findall(folded(text))
        n = min(10, len(w))
        for k in range(len(w) - n + 1 if w else 0):
            windows.setdefault(tuple(w[k : k + n]), set()).add(str(item))
    out = {}
    for i, text in enumerate(texts):
        w, hit, found = TERM.findall(folded(text)), set(), set()
        for n in {len(k) for k in windows}:
            for k in range(len(w) - n + 1):
                if items_here := windows.get(tuple(w[k : k + n])):
                    hit.update(range(k, k + n))
                    found |= items_here
        out[i] = (len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    return out


def test_decontamination_matches_every_window(spark, tmp_path):
    rng = random.Random(3)
    items = [(k, sentence(rng, n)) for k, n in enumerate([1, 4, 5, 7, 9, 10, 11, 15, 30, 60])] + [(10, None), (11, "..."), (12, "la la " * 9)]
    texts = odd_texts()
    for _ in range(120):
        w = (rng.choice(items)[1] or "").split(" ") if rng.random() < 0.8 else []
        cut = rng.randint(0, len(w) // 3)
        texts.append(f"{sentence(rng, rng.randint(0, 30))}. {' '.join(w[cut : cut + rng.randint(5, 40)]).upper()}, {sentence(rng, 5)}")
    texts += ["la " * 40, items[8][1] + " " + items[9][1]]
    spark.createDataFrame(rows(texts), SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in decontamination.contaminated_documents(spark, str(tmp_path)).collect()}
    want = benchmark_hits(texts, items)
    assert got == want and sum(w[4] for w in want.values()) > 20
    clean = decontamination.clean_documents(spark.read.parquet(f"{tmp_path}/documents.parquet"), spark.read.parquet(f"{tmp_path}/benchmark.parquet"))
    assert sorted(r.doc_id for r in clean.collect()) == [i for i, w in want.items() if not w[4]]


def test_decontamination_of_empty_tables(spark):
    docs = spark.createDataFrame(rows(odd_texts()), SCHEMA)
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert decontamination.clean_documents(docs, items.limit(0)).count() == docs.count()
    assert decontamination.clean_documents(docs.limit(0), items).count() == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(re.sub("[ -]", "", m)) <= 19 and personal_data.luhn(re.sub("[ -]", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def test_personal_data_equals_the_patterns():
    rng, automaton = random.Random(4), personal_data._automaton()
    for _ in range(20_000):
        text = "".join(rng.choice(["1", "25", "4111", ".", "+", "-", "@", " ", "a", "(", "%", "é", "b.c"]) for _ in range(rng.randint(0, 30)))
        want = sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(PATTERNS.values()) for m in re.finditer(p, text) if ok(m[0]))
        assert [s for s in personal_data.spans(text, automaton) if s[1] < 4] == want, text


def test_personal_data_behind_cues():
    # All numbers and addresses are invented or published examples.
    def kinds(text):
        return {personal_data.KINDS[k]: text[a:b] for a, k, b in personal_data.spans(text, personal_data._automaton())}

    assert kinds("IBAN: GB82 WEST 1234 5698 7654 32 is mine")["iban"] == "GB82 WEST 1234 5698 7654 32"
    assert "iban" not in kinds("IBAN: GB83 WEST 1234 5698 7654 32")
    assert kinds("my account no. 12345678.")["account"] == "12345678"
    assert kinds("see https://joe:pw@example.org/x")["login"] == "joe:pw@example.org"
    assert kinds("see https://example.org/x and +one") == {}
    assert kinds('my_TOKEN = "8b44e15e09fd311c3cf3163b66d5a987" etc')["secret"] == "8b44e15e09fd311c3cf3163b66d5a987"
    assert kinds("api_key_token: Zx9-aaaa_bbbbCCCC1234.")["secret"].startswith("Zx9-aaaa")
    assert kinds("a token = nothing, the secret: conversationalists, password=aaaaaaaaaaaaaaaaaaaa1") == {}
    assert kinds("9" * 100_000 + ".1") == {}


def test_personal_data_of_odd_rows(spark):
    docs = spark.createDataFrame(rows(odd_texts()) + [(None, "a@b.cd", None, None, None, None, None)] * 2, SCHEMA)
    found = personal_data.found(docs).collect()
    assert [r.doc_id for r in found if r.spans] == [None, None] and len(found) == docs.count()


def test_edit_distance_matches_the_built_in_one(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(0, 8))) for _ in range(6000)]
    pairs = spark.createDataFrame(list(zip(words[::2], words[1::2], strict=True)), "a string, b string")
    both = pairs.select(F.levenshtein("a", "b").alias("want"), lines.edit_distance(F.col("a"), F.col("b")).alias("got"))
    assert both.where("coalesce(got, 9) != if(want > 2, 9, want)").count() == 0
    assert both.where("got is not null").count() > 100


def edits(x, y) -> int:
    """Plain edit distance of two sequences."""
    row = list(range(len(y) + 1))
    for i, a in enumerate(x, 1):
        before, row[0] = row[0], i
        for j, b in enumerate(y, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (a != b))
    return row[-1]


def near(x: str, y: str) -> bool:
    a, b = x.split(" "), y.split(" ")
    words = min(len(a), len(b))
    if words < 20:
        return min(len(x), len(y)) >= 20 and abs(len(x) - len(y)) <= 2 and edits(x, y) <= 2
    most = 3 if words >= 68 else 2
    return abs(len(a) - len(b)) <= most and edits(a, b) <= most


def changed(rng: random.Random, units: list[str], n: int, new: list[str]) -> list[str]:
    out = list(units)
    for _ in range(n):
        at = rng.randrange(len(out))
        out[at : at + rng.randint(0, 1)] = [rng.choice(new)] * rng.randint(0, 1)
    return out


def test_near_pairs_of_lines_match_all_pairs(spark):
    # Lengths on both sides of every limit, edits anywhere.
    rng, families = random.Random(6), []
    for n in [4, 5, 6, 8, 12, 17, 18, 19, 20, 21, 22, 23, 29, 30, 31, 32, 44, 45, 46, 47, 60, 66, 67, 68, 69, 70, 71, 101, 102, 103, 152, 230] * 2:
        base = sentence(rng, n)
        family = {base} | {"".join(changed(rng, list(base), k, ["x", " "])) for k in (1, 2, 2, 3)}
        family |= {" ".join(changed(rng, base.split(" "), k, ["xyz", "new"])) for k in (1, 2, 2, 3, 3, 4)}
        families.append(sorted(family))
    table = spark.createDataFrame([(x,) for family in families for x in family], "line string").distinct().withColumn("hash", F.xxhash64("line"))
    line = {r.hash: r.line for r in table.collect()}
    got = {frozenset((line[r.a], line[r.b])) for r in lines.near_pairs(lines.with_search_keys(table), table).collect()}
    want = {frozenset((x, y)) for family in families for x in family for y in family if x < y and near(x, y)}
    assert got == want and len(want) > 500


def test_long_lines_with_changed_words_are_near_repeats(spark):
    rng, texts = random.Random(8), []
    for n in (21, 40, 60, 100, 300, 1000):
        words = sentence(rng, n).split(" ")
        replaced = ["replaced" if k in (7, 15) else w for k, w in enumerate(words)]
        texts += [" ".join(words), " ".join(replaced), " ".join(words[: n // 3] + words[n // 3 + 1 :])]
    # A text without spaces, made up of random characters.
    unspaced = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(200))
    texts += [unspaced, unspaced[:50] + "一二三" + unspaced[53:], unspaced[:90] + unspaced[93:]]
    out = lines.deduplicated(spark.createDataFrame(rows(texts), SCHEMA)).collect()
    assert {r.doc_id for r in out if r.removed} == {i for i in range(len(texts)) if i % 3}


def test_repeated_lines_are_removed(spark):
    long = "This line is long enough to have a near copy."
    texts = [f"{long}\nshort\n\nshort", f"own text\n{long[:-1]}!\n\nshart", None, "", long, f"{long}\n{long}"]
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    out = {r.doc_id: (r.text, r.removed) for r in lines.deduplicated(docs).collect()}
    assert out == {0: (f"{long}\nshort\n", [3]), 1: ("own text\n\nshart", [1]), 2: (None, []), 3: ("", []), 4: ("", [0]), 5: ("", [0, 1])}
    assert lines.deduplicated(docs.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["documents"])
def test_queries_return_every_document(spark, sf0001, name):
    n = spark.read.parquet(f"{sf0001}/{name}.parquet").count()
    for query in (near_duplicates.near_duplicate_groups, decontamination.contaminated_documents, personal_data.personal_data, lines.removed_lines):
        assert query(spark, sf0001).select("doc_id").distinct().count() == n
