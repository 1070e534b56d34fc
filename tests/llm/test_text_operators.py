"""The text operators against plain Python statements of their results, on invented rows."""

import gzip
import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from corpus_pipeline import near_copies
from tollgate.llm import near_dedup, warc
from tollgate.llm.exact_dedup import duplicate_groups, unique_documents
from tollgate.llm.license_texts import TEXTS as LICENCES
from tollgate.llm.licenses import find_texts, license_scan, words_of_holders
from tollgate.llm.mixing import mix_sources
from tollgate.llm.near_dedup import distinct_documents, near_duplicates
from tollgate.llm.pii import find_pii, pii_summary
from tollgate.llm.quality import fit_scorer, good_documents, score_quality
from tollgate.llm.simhash import fingerprints, within_radius
from tollgate.llm.tokens import decode_documents, default_ranks, encode, encode_documents, tokenizer
from tollgate.llm.url_rules import filter_urls

WORDS = [f"w{i * i % 997}" for i in range(400)]
PROSE = " ".join(WORDS[:120])
# Invented texts: the card, account and phone numbers, addresses and tokens are made up.
TEXTS = [
    None, "", " ", "one two", "ONE two", "one  two", PROSE, PROSE, PROSE.upper(), PROSE.replace("w16", "changed", 1),
    " ".join(WORDS[200:300]), "É é École MIT License and mit  license", "gnu General-Public License", "x" * 40000,
    "a@b.c@d.e a@b.c_x@d.e x@y", "1.2.3.4.5.6.7.8 300.1.1.1", "card 4111 1111 1111 1111 41111111111111111111111 0000-0000-0000-0",
    "é😀 call +1 (555) 555-1234", "IBAN GB82 WEST 1234 5698 7654 32", "9" * 30000, "1 " * 20000, "\x1c tab\tand\r\nfeed 's'll don't",
]
ROWS = [(i, text, "fr" if i % 3 else None, i) for i, text in enumerate(TEXTS)]
SCHEMA = "doc_id long, text string, source string, id int"  # "id" clashes with a name the operators use


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return (text or "").encode().lower().decode()


def test_exact_duplicates(docs):
    groups = defaultdict(list)
    for i, text, *_ in ROWS:
        groups[lower(text)].append(i)
    want = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}
    assert {tuple(r) for r in duplicate_groups(docs).collect()} == want
    assert {tuple(r) for r in unique_documents(docs).collect()} == {ROWS[max(ids)] for ids in groups.values()}


def test_exact_duplicates_of_a_frequent_text_repeated_rows_and_missing_ids(spark):
    rows = [(i, "Copy") for i in range(300)] + [(299, "copy"), (None, "copy"), (1000, "b"), (1000, "B"), (None, "c")]
    found = duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    assert sorted((r.group_size, r.keep_id or -1) for r in found if r.kept) == [(1, -1), (2, 1000), (302, 299)]


def plain_groups(rows, percent=85):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        n = min(5, len(words))
        sets[i] = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    return {(i, len(sets[i]), label[i], label[i] == i) for i in sets}


def test_near_duplicates(spark, docs):
    rows = [(i, text) for i, text, *_ in ROWS]
    for k in range(1, 12):  # a chain of texts, each near the one before it only
        rows.append((100 + k, " ".join(WORDS[2 * k:2 * k + 100])))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent=85).collect()
    assert {tuple(r) for r in found} == plain_groups(rows)
    kept = {i for i, _, _, stays in plain_groups([(i, text) for i, text, *_ in ROWS], 80) if stays}
    assert {tuple(r) for r in distinct_documents(docs).collect()} == {ROWS[i] for i in kept}


@pytest.mark.parametrize("alike", [0.8, 0.85])
def test_links_at_the_threshold_are_hardly_missed(alike):
    needed = math.ceil(near_dedup.HASHES * (alike - near_dedup.DOUBT))
    doubted = sum(math.comb(near_dedup.HASHES, k) * alike**k * (1 - alike) ** (near_dedup.HASHES - k) for k in range(needed))
    never_met = (1 - alike**near_dedup.SHARED) ** near_dedup.TREES
    assert doubted + never_met < 1e-4


def test_near_copies_of_the_corpus_are_four_fifths_alike(spark):
    rows = [(i, " ".join(WORDS[:100] + [f"x{i}-{k}" for k in range(10)])) for i in range(2)]  # 96 of 116 shingles in common
    assert [r.doc_id for r in near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()] == [0]


def test_near_duplicates_of_few_members_of_a_crowd(spark):
    """Variants of one text, many of which are near a few others only."""
    dice = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for k in range(400):
        own = list(dice.choice(texts) if k % 4 == 3 else words)
        for place in dice.sample(range(300), dice.choice([1, 2, 3, 4, 5, 6])):
            own[place] = f"x{k}-{place}"
        texts.append(own)
    sets = [{tuple(t[i:i + 5]) for i in range(296)} for t in texts]
    group = list(range(400))
    for a in range(400):
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent=85).collect()
    assert 1 < len(set(group)) < 400
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))


def test_near_duplicates_in_pairs_within_a_crowd(spark):
    """Texts with a common start, 84 % alike; the first forty are 86 % alike in pairs."""
    start, group = [f"w{i}" for i in range(404)], [i // 2 * 2 if i < 40 else i for i in range(1500)]
    rows = [(i, " ".join(start + [f"p{group[i]}-{k}" for k in range(5)] + [f"o{i}-{k}" for k in range(33)])) for i in range(1500)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(8), percent=85).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))


def test_licenses(docs):
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    for row in license_scan(docs).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(TEXTS[row.doc_id]))
        places = [(i, label) for p, label in phrases.items() for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
        starts = [i for i, _ in places]
        assert row[:6] == (row.doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))
        assert 0 <= row.score <= 1


def test_edited_copies_of_licence_texts(spark):
    dice, rows, want = random.Random(6), [], {}
    for i, (label, (key, text)) in enumerate(LICENCES.items()):
        words = text.split()
        edited = [w for n, w in enumerate(words) if n < 60 or dice.random() > 0.04]
        edited[70:70] = ["added", "words"]
        rows += [(10 * i, text), (10 * i + 1, f"{PROSE} {' '.join(edited)} {PROSE}"), (10 * i + 2, " ".join(words[:len(words) // 4])), (10 * i + 3, " ".join(sorted(words)))]
        want |= {10 * i: {label}, 10 * i + 1: {label}}
    texts = spark.createDataFrame([(label, *text) for label, text in LICENCES.items()], "label string, key string, text string")
    found = defaultdict(set)
    for r in find_texts(spark.createDataFrame([*rows, (None, rows[0][1]), (999, None)], "doc_id long, text string"), texts).collect():
        found[r.doc_id].add(r.label)
    assert found == want


def test_only_holders_of_a_key_phrase_are_looked_up(spark):
    texts = spark.createDataFrame([("mit", "granted free of charge", "")], "label string, key string, text string")
    docs = [(1, "Granted, free of CHARGE!"), (2, "granted free of charges"), (3, "charge granted free of"), (4, None), (None, "granted free of charge")]
    found = words_of_holders(spark.createDataFrame(docs, "doc_id long, text string"), texts).collect()
    assert sorted(found) == [(1, "mit", place, word) for place, word in enumerate("granted free of charge".split())]


def luhn(value):
    digits = re.sub("[^0-9]", "", value)
    total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return 13 <= len(digits) <= 19 and total % 10 == 0


def test_personal_data(docs):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) < 256 for x in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(re.sub("[^0-9]", "", v)) <= 15),
    }
    for row in pii_summary(find_pii(docs)).collect():
        spans = [(k, m.start(), m.end()) for k, (p, ok) in kinds.items() for m in re.finditer(p, TEXTS[row.doc_id] or "") if ok(m[0])]
        count = Counter(k for k, *_ in spans)
        text = ",".join(":".join(map(str, s)) for s in spans)
        assert row[1:6] == (*(count[k] for k in kinds), hashlib.sha256(text.encode()).hexdigest())
    assert [s.kind for r in find_pii(docs).collect() for s in r.spans if r.doc_id == 18] == ["iban"]


def test_a_context_word_holds_for_a_list(spark):
    keys = [c * 31 + "1" for c in "abcdef"]
    texts = [  # made-up numbers and tokens
        "SSN: 123-45-6789, 987-65-4321, 111-22-3333 and 222-33-4444", "tokens " + "\n".join(keys),
        "123-45-6789, 987-65-4321", "111-22-3333, ssn 123-45-6789" + " far" * 20 + " 987-65-4321, 222-33-4444",
    ]
    found = find_pii(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: [s.value for s in r.spans] for r in found} == {
        0: ["123-45-6789", "987-65-4321", "111-22-3333", "222-33-4444"], 1: keys, 2: [], 3: ["123-45-6789"]}


def test_offsets_in_a_text_with_very_many_matches(spark):
    text = "".join(f"{'é' * (i % 7)} user{i}@example.org, 10.0.{i % 300}.1;" for i in range(50_000))  # made-up log
    found = find_pii(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().spans
    assert len(found) == 50_000 + sum(i % 300 < 256 for i in range(50_000))
    assert all(text[s.start:s.end] == s.value for s in found)


def test_tokens_round_trip(docs):
    codec = tokenizer(default_ranks())
    for row in decode_documents(encode_documents(docs)).collect():
        text = TEXTS[row.doc_id] or ""
        assert list(row.ids) == codec.encode_ordinary(text) and bytes(row.decoded) == text.encode()


@pytest.mark.parametrize("leaf", [1, 3, 20])
def test_encoding_in_halves_equals_encoding_whole(leaf):
    codec = tokenizer(default_ranks())
    for text in (t[:600] for t in TEXTS if t):
        assert encode(text, codec, leaf) == codec.encode_ordinary(text)


def test_mixing(spark, nothing):
    rows = [(i, "x" * 10, "big" if i % 4 else "small") for i in range(8000)] + [(9000, "y", None), (9001, None, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, {"big": 1, "small": 1})
    share = Counter(r.source for r in mixed.collect())
    assert set(share) == {"big", "small"} and all(abs(n - 4000) < 300 for n in share.values())
    assert mixed.columns == docs.columns and sorted(mixed.collect()) == sorted(mix_sources(docs, {"big": 1, "small": 1}).collect())
    copies = Counter(Counter(r.doc_id for r in mixed.collect() if r.source == "small").values())
    assert abs(copies[2] / 2000 - 0.2707) < 0.04  # two copies at a mean of two
    assert mix_sources(nothing, {"fr": 1}).count() == 0


def test_mixing_takes_the_sources_that_the_table_holds(spark):
    rows = [(i, "x" * 10, ("web", "books", None)[min(i % 8, 2)]) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    share = Counter(r.source for r in mix_sources(docs).collect())
    assert set(share) == {"web", "books", None} and all(abs(n - 8000 / 3) < 300 for n in share.values())
    tiny = spark.createDataFrame([(1, "x" * 900_000, "web"), (2, "yyy", None)], "doc_id long, text string, source string")
    assert abs(mix_sources(tiny).filter("source is null").count() - 150_000) < 2000  # as many characters as the long text


def test_quality_on_held_out_rows(spark, docs):
    good = [(i, " ".join(WORDS[i % 300:i % 300 + 60]) + ".") for i in range(400)]
    junk = ["$$$ ".join(WORDS[:50]), "SHOUT!! " * 50, "same " * 80, " | ".join(WORDS[:50])]
    bad = [(1000 + i, junk[i % 4] + f" {WORDS[i]}") for i in range(60)]
    scorer = fit_scorer(spark.createDataFrame(good[:300] + bad[:40], "doc_id long, text string"))
    held_out = spark.createDataFrame(good[300:] + bad[40:], "doc_id long, text string")
    right = sum(r.kept == (r.doc_id < 1000) for r in score_quality(held_out, scorer=scorer).collect())
    assert right >= 0.95 * held_out.count()
    assert not {r.doc_id for r in good_documents(docs).collect()} & {0, 1, 2}


def test_quality_tells_words_from_letter_salad(spark):
    """Invented prose in two scripts; the salad has the same form, but each letter stands for another."""
    dice = random.Random(4)
    scripts = [["".join(dice.choice(c) + dice.choice(v) for _ in range(dice.randrange(1, 4))) for _ in range(300)] for c, v in (("bdfglmnprst", "aeiou"), ("бвгдклмнпрст", "аеиоу"))]
    texts = [" ".join(dice.choices(scripts[i % 2], k=80)).capitalize() + "." for i in range(700)]
    scorer = fit_scorer(spark.createDataFrame(list(enumerate(texts[:600])), "doc_id long, text string"))
    for i, text in enumerate(texts[600:]):
        alphabet = sorted({c for c in text.lower() if c.isalpha()})
        salad = text.lower().translate(str.maketrans(dict(zip(alphabet, dice.sample(alphabet, len(alphabet))))))
        assert scorer.score(text.encode()) > max(0.5, scorer.score(salad.capitalize().encode()))


def test_fingerprints(spark, docs):
    found = {r.doc_id: r.fingerprint for r in fingerprints(docs).collect()}
    assert len(found) == len(ROWS) and found[6] == found[7] == found[8] and found[0] == found[1] == 0
    assert (found[6] ^ found[9]).bit_count() < 16 < (found[6] ^ found[10]).bit_count()
    near = [0, 1, 7, 15, -1, -2, 1 << 62, (1 << 62) + 8, -(1 << 63)]
    pairs = within_radius(spark.createDataFrame([(x,) for x in [*near, 7, None]], "fingerprint long"), 3).collect()
    bits = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    assert {tuple(r) for r in pairs} == {(a, b, bits(a, b)) for a in near for b in near if a < b and bits(a, b) <= 3}


RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", None, "block"), (None, "/", "block")]


def test_url_rules(spark):
    want = {
        "http://a.NET/": "net/", "http://net": None, "x://b.example.net/en/1?q": "example.net/en/", "x://example.net/fr": "net/",
        "http://xnet/": None, "http://www.example.com/de/#a": "example.com/de/", "http://example.com/en/": None, "q.org": None,
        "http://q.org": "org", "": None, "://": None, "http://a.net:80/": None,
    }
    rows = [(i, url) for i, url in enumerate([*want, None, *["http://a.NET/"] * 200])]
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = filter_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()
    assert sorted(r.page_id for r in found) == list(range(len(rows)))
    for r in found:
        assert r.rule == want.get(rows[r.page_id][1])
        assert r.verdict == ("block" if r.rule and r.rule != "example.net/en/" else "allow")


def test_archives(spark, workdir):
    long = "é" * 60
    rows = [(3, "http://a", long), (1, None, long), (2, "b\nc", long), (4, "d", None), (5, "e", "short"), (6, "f", "short"), (None, "g", long)]
    files = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{workdir}/archives")
    found = warc.read_archives(files, f"{workdir}/archives").collect()
    assert {(r.id, r.record_type, r.refers_to, r.payload_bytes) for r in found} == {
        ("1", "response", None, 120), ("2", "revisit", "1", 120), ("3", "revisit", "1", 120), ("4", "response", None, 0),
        ("5", "response", None, 5), ("6", "response", None, 5), (None, "response", None, 120)}
    assert {bytes(r.payload).decode() for r in found if r.payload is not None} == {long, "", "short"}


def test_a_changed_payload_is_noticed():
    digest = hashlib.sha256(b"page").hexdigest()
    right, wrong = (gzip.decompress(warc._record("1", "u", payload, 4, digest, None)) for payload in (b"page", b"pace"))  # corrupted for the test
    assert warc._parse(right, True)[5:] == (digest, b"page")
    with pytest.raises(ValueError, match="digest"):
        warc._parse(wrong, True)


def test_zip_directory_with_64_bit_sizes(tmp_path):
    import zipfile

    path = tmp_path / "wide.zip"
    with zipfile.ZipFile(path, "w") as packed:
        for name in ("a", "b"):
            with packed.open(name, "w", force_zip64=True) as member:
                member.write(name.encode() * 5)
    with open(path, "rb") as source:
        members = warc.zip_members(source, path.stat().st_size)
        for name, (start, length) in members.items():
            source.seek(start)
            assert source.read(length) == name.encode() * 5
    assert set(members) == {"a", "b"}


def test_empty_tables(spark, nothing, workdir):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for found in (
        duplicate_groups(nothing), near_duplicates(nothing), license_scan(nothing), find_pii(nothing), score_quality(nothing),
        decode_documents(encode_documents(nothing)), fingerprints(nothing), filter_urls(pages, rules),
        warc.read_archives(warc.write_archives(pages, f"{workdir}/none"), f"{workdir}/none"),
    ):
        assert found.count() == 0
