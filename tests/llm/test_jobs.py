"""The jobs over a folder of tables, and the whole corpus preparation, against plain Python.  All rows are made up."""

import hashlib
import random
import re

import pytest

import corpus_pipeline
from tollgate.llm import jobs
from tollgate.llm.tokens import default_ranks, tokenizer

DICE = random.Random(8)
WORDS = ["".join(DICE.choice("bdlmnrst") + DICE.choice("aeiou") for _ in range(DICE.randrange(1, 4))) for _ in range(400)]
PROSE = [" ".join(DICE.choices(WORDS, k=DICE.randrange(60, 120))).capitalize() + "." for _ in range(60)]
TEXTS = [*PROSE, PROSE[0], PROSE[0].upper(), PROSE[1] + " More.", None, "", "$$ ## " * 60, "Mail me@example.org or +1 555 123 4567. MIT License", "é😀\n" * 30]
SOURCES = ["web", "books", None]
URLS = [
    "http://a.NET/x", "https://www.example.net/en/1?q=/de/", "https://example.net/fr", "http://example.com/de/a#b", "http://example.com/en", "x://q.org/fr/",
    "no url", "://", None, "http://net", "http://xnet/",
]


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    docs = [(i, text, "en", SOURCES[i % 3], len(text or "")) for i, text in enumerate(TEXTS)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{path}/documents.parquet")
    pages = [(i, url, "page " * (i % 3 * 40) if i else None) for i, url in enumerate(URLS)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def test_token_digests(spark, folder):
    codec = tokenizer(default_ranks())
    want = set()
    for i, text in enumerate(TEXTS):
        ids = codec.encode_ordinary(text or "")
        want.add((i, len(ids), sha(",".join(map(str, ids))), sha(text or "")))
    assert {tuple(r) for r in jobs.token_digests(spark, folder).collect()} == want


def test_url_verdicts(spark, folder):
    want = set()
    for i, url in enumerate(URLS):
        host, path = re.fullmatch(r"(?s)(?:.*?://([^/?#]*)([^?#]*).*|.*)", url or "").groups()
        host, path = (host or "").lower(), path or ""
        fits = [(h.count("."), len(p), h + p, v) for h, p, v in jobs.URL_RULES if ("." + host).endswith("." + h) and path.startswith(p)]
        *_, rule, verdict = max(fits, default=(None, "allow"))
        want.add((i, host, path, rule, verdict))
    assert {tuple(r) for r in jobs.url_verdicts(spark, folder).collect()} == want


def test_archive_round_trip(spark, folder):
    payloads = [("page " * (i % 3 * 40) if i else "").encode() for i in range(len(URLS))]
    first = {p: payloads.index(p) for p in payloads if len(p) >= 100}
    want = {(i, len(p), sha(p), "revisit" if first.get(p, i) != i else "response", first[p] if first.get(p, i) != i else None) for i, p in enumerate(payloads)}
    assert {tuple(r) for r in jobs.archive_round_trip(spark, folder).collect()} == want


def test_scans_give_a_row_for_every_document(spark, folder):
    mail = TEXTS.index("Mail me@example.org or +1 555 123 4567. MIT License")
    found = {r.doc_id: r for r in jobs.personal_data(spark, folder).collect()}
    assert len(found) == len(TEXTS) and (found[mail].n_email, found[mail].n_phone) == (1, 1)
    labels = {r.doc_id: r for r in jobs.license_labels(spark, folder).collect()}
    assert len(labels) == len(TEXTS) and (labels[mail].labels, labels[mail].base_labels, labels[mail].first_word) == ("mit", "mit", 9)
    kept = {r.doc_id: r.kept for r in jobs.quality_scores(spark, folder).collect()}
    assert len(kept) == len(TEXTS) and kept[2] and not any(kept[i] for i, t in enumerate(TEXTS) if not t)


def test_corpus_preparation(spark, folder):
    """What comes out is good, has no copies, exact or near, and decodes to what went in."""
    found = corpus_pipeline.run(spark, folder).collect()
    digests = {sha(t or ""): i for i, t in enumerate(TEXTS)}
    left = {digests[r.text_sha256] for r in found}
    assert all(TEXTS[r.doc_id] and sha(TEXTS[r.doc_id]) == r.text_sha256 and r.n_tokens == len(r.ids) for r in found)
    assert len(left & {0, 60, 61}) <= 1 and len(left & {1, 62}) <= 1 and len(left) > 20
    assert not left & {i for i, t in enumerate(TEXTS) if not t or t.startswith("$$")}
