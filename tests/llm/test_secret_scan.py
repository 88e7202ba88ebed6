import hashlib
import re

from pyspark.sql import functions as F
from texts import ODD

from tidemark.llm.guess_cost import guess_bits
from tidemark.llm.secret_scan import LEAST_GUESS_BITS, credential_spans, find_secrets, ranked_words, secret_report

# All credentials below are made up for these tests.


def found(text):
    spans = credential_spans(text)
    return [(kind, text[start:end]) for kind, start, end, value in spans if kind != "guess" or guess_bits(value) >= LEAST_GUESS_BITS]


def test_known_shapes():
    assert found("x PassWord = 'abcdefgh' y") == [("assign", "PassWord = 'abcdefgh")]
    # The assigned value ends at the colon and is too short, but the whole value is costly to guess.
    assert found("secret=short token=token:abcdefghijk") == [("guess", "token:abcdefghijk")]
    assert found("é AKIAABCDEFGHIJKL AKIASHORT") == [("access", "AKIAABCDEFGHIJKL")]
    assert found("0123456789abcdef" * 2 + " " + "f" * 31) == [("hex", "0123456789abcdef" * 2)]
    assert found("api_key: " + "ab12" * 9) == [("assign", "api_key: " + "ab12" * 9), ("hex", "ab12" * 9)]
    # Only ASCII letters match in either case, so a long s is no s.
    assert found("paſsword=abcdefgh") == []


def test_values_after_credential_words_count_by_their_guess_cost():
    assert found('pwd: "x9$Kq2!vLm#"') == [("guess", "x9$Kq2!vLm#")]
    assert found("passphrase = changeme123 pwd=qwertyuiop pwd=2024-01-05 pwd=aaaaaaaaaaaa") == []


def test_values_are_covered_whole_and_compound_names_count():
    assert found('password = "Tr0ub4dor&3xtra!Long"') == [("assign", 'password = "Tr0ub4dor'), ("guess", "Tr0ub4dor&3xtra!Long")]
    assert found("f(token=q7Vzm2Lx9kWp), x") == [("assign", "token=q7Vzm2Lx9kWp")]
    for name in ("SECRET_KEY = '", '"secretKey": "', "client-secret-key: ", "secretkey=", "DB_PASSWORD_2 = '"):
        assert found(name + "x9$Kq2!vLm#") == [("guess", "x9$Kq2!vLm#")]
    assert found("secretary: x9$Kq2!vLm#") == [] == found("secret_" * 200_000)


def test_guess_cost_prefers_the_cheapest_split():
    assert guess_bits("") == 0
    assert guess_bits("password") < guess_bits("password1987") < guess_bits("pasxword1987") < guess_bits("q7#Vz!m2Lx9@")
    assert guess_bits("abcabcabcabc") < guess_bits("abcabdabeabf")
    assert guess_bits("p4ssw0rd") < guess_bits("p4sxw0rd")
    assert guess_bits("a" * 50_000) < 30 < guess_bits("xK3$9!" * 2)
    assert guess_bits("asdfghjkl") < guess_bits("asdfhgjkl")


def test_odd_rows(corpus):
    long = "word " * 40_000 + "secret=abcdefgh12"
    docs = corpus(ODD + [(None, "token=abcdefgh"), (50, long)]).withColumn("spans", F.lit(0))
    rows = {r["doc_id"]: r["spans"] for r in find_secrets(docs).collect()}
    assert len(rows) == len(ODD) + 2 and [s["start"] for s in rows[50]] == [200_000]
    assert [tuple(s)[:3] for s in rows[None]] == [("assign", 0, 14)] and [d for d, _ in ODD if rows[d]] == [12]  # a long run of one letter reads as hexadecimal
    assert find_secrets(corpus([])).count() == 0


def test_words_of_the_corpus_are_cheap_to_guess(corpus):
    prose = "Copies were provided to the office, getrennt mitgeteilt."
    leak = "password: kqzvwxjtrpl"
    rows = [(1, prose), (2, prose), (3, "credentials: provided separately"), (4, "Token: mitgeteilt"), (5, leak), (6, leak), (7, "pwd: kqzvwxjtrpl")]
    found = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in find_secrets(corpus(rows)).collect()}
    assert found == {1: [], 2: [], 3: [], 4: ["assign"], 5: ["assign"], 6: ["assign"], 7: ["guess"]}
    docs = corpus([(1, "one two six"), (2, "two six"), (3, "six")])
    assert {tuple(r) for r in ranked_words(docs).collect()} == {("six", 1), ("two", 2)}


def test_rare_words_are_known_however_many_there_are(corpus):
    letters = "abcdefghijklmnopqrstuvwxyz"
    name = lambda i: "".join(letters[i // 26**k % 26] for k in range(4)) + "zqxj"
    words = " ".join(map(name, range(60_000)))
    rare = "kvwpzhtrmj"
    rows = [(1, words), (2, words), (3, words), (4, rare), (5, rare), (6, f"passphrase: {rare}"), (7, "passphrase: kvwpzhtrmq")]
    found = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in find_secrets(corpus(rows)).collect()}
    assert found == {1: [], 2: [], 3: [], 4: [], 5: [], 6: [], 7: ["guess"]}


def test_report_matches_a_plain_reading(corpus, tmp_path, spark):
    made_up = ["Secret: 'abcdefgh12' AKIAABCDEFGHIJKLMN", "token = abc api-key=zzzzzzzzz apikey=zzzzzzzzz " + "0f" * 20, None, "", "passwd=AKIAABCDEFGHIJKLMN"]
    corpus(list(enumerate(made_up))).write.parquet(f"{tmp_path}/documents.parquet")
    assign = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for r in secret_report(spark, str(tmp_path)).collect():
        text = made_up[r["doc_id"]] or ""
        kinds = {
            "assign": [m.span() for m in re.finditer(assign, text, re.I | re.A) if len(m[1]) >= 8],
            "access": [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16],
            "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32],
        }
        listed = sorted((start, list(kinds).index(k), f"{k}:{start}:{end}") for k, spans in kinds.items() for start, end in spans)
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [len(s) for s in kinds.values()]
        assert r["base_sha256"] == hashlib.sha256(",".join(s for *_, s in listed).encode()).hexdigest()
