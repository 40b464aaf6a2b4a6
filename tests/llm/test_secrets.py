"""Secrets in made-up texts; every credential here is invented for the test."""

import base64
import random
import string

import pytest

from outbreak_lens.llm.secrets import find_secrets, known_spans, mask_secrets, novel_spans

# Invented key, not a real one.
RANDOM_KEY = "".join(random.Random(8).choices(string.ascii_letters + string.digits, k=40))
TEXTS = {
    1: 'é token = "abc" then PASSWORD: hunter22222 end',
    2: "AKIA" + "Z" * 12 + " AKIAZZ " + "0a" * 16 + " " + "0a" * 15,
    3: f"the authorization header was Bearer {RANDOM_KEY} ok",
    4: "authorization_provider_configuration_2 client identifier example_notification_settings_v2",
    5: None, 6: "", 7: "secret=token=abcdefgh", 8: "password: secret = abcdefghij",
    9: f"nothing said about {RANDOM_KEY}", 10: "ſecret: abcdefghijkl apikey:'x.y-z_12'",
}


def test_spans(spark):
    docs = spark.createDataFrame([(*i, "x") for i in TEXTS.items()], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in find_secrets(docs).collect()}
    start = TEXTS[3].index(RANDOM_KEY)
    assert {i: r.spans for i, r in got.items()} == {
        1: "assign:21:42", 2: "access:0:16,hex:24:56", 3: f"novel:{start}:{start + 40}", 4: "", 5: "", 6: "",
        7: "assign:0:21", 8: "", 9: "", 10: f"assign:{TEXTS[10].index('apikey')}:{len(TEXTS[10]) - 1}"}
    assert (got[2].n_assign, got[2].n_access, got[2].n_hex) == (0, 1, 1)
    assert find_secrets(docs.limit(0)).collect() == []


def test_masking_keeps_the_rest(spark):
    docs = spark.createDataFrame([(*i, 5) for i in TEXTS.items()], "doc_id long, text string, n int")
    got = {r.doc_id: r.text for r in mask_secrets(docs).collect()}
    assert got[1] == 'é token = "abc" then [secret] end' and got[3].endswith("Bearer [secret] ok")
    assert all(got[i] == TEXTS[i] for i in (4, 5, 6, 8, 9))


def test_keys_of_many_lines_are_found_whole(spark):
    # Invented bytes between the marks of a key, and an invented key on one long line; neither is real.
    body = base64.encodebytes(random.Random(4).randbytes(1191)).decode().replace("\n", "")
    lines = "\n".join(body[i:i + 64] for i in range(0, len(body), 64))
    marks = "-----BEGIN RSA PRIVATE KEY-----\n{}\n-----END RSA PRIVATE KEY-----\nThe end."
    long = "".join(random.Random(5).choices(string.ascii_letters + string.digits, k=9000))
    texts = [marks.format(lines), f"the private part:\n{lines[:-20]}", f"private {long} end", marks.format("put-your-own-key-here\n...")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in mask_secrets(docs).collect()}
    assert got[0] == marks.format("[secret]") and got[2] == "private [secret] end" and got[3] == texts[3]
    assert set(got[1].removeprefix("the private part:\n").split("\n")) == {"[secret]"}


def test_a_key_that_stands_twice_is_masked_twice(spark):
    # The same invented key, said twice, and defined under a name and then used.
    texts = [f"the authorization header was Bearer {RANDOM_KEY} ok\n" * 2,
             f"export SHOP_SECRET_KEY={RANDOM_KEY}\ncurl -H 'Authorization: Bearer {RANDOM_KEY}' shop.example"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in mask_secrets(docs).collect()}
    assert got[0] == texts[0].replace(RANDOM_KEY, "[secret]")
    assert got[1].count("[secret]") == 2 and RANDOM_KEY not in got[1]


def plain_known_spans(text):
    """The known patterns spelled out character by character."""
    found = []

    def run(at, allowed):
        end = at
        while end < len(text) and text[end] in allowed:
            end += 1
        return end

    def assigned(at):
        folded = "".join(c.lower() if c in string.ascii_uppercase else c for c in text[at:at + 8])
        for name in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            if folded.startswith(name):
                end = at + len(name)
                end = run(end + (text[end:end + 1] in ("'", '"')), " ")
                if text[end:end + 1] in (":", "="):
                    end = run(end + 1, " ")
                    value = end + (text[end:end + 1] in ("'", '"'))
                    return value, run(value, string.ascii_letters + string.digits + "+/_.=-")
        return 0, 0

    def access(at):
        return at, run(at + 4, string.ascii_uppercase + string.digits) if text.startswith("AKIA", at) else at

    for kind, match, least in (("assign", assigned, 8), ("access", access, 16), ("hex", lambda at: (at, run(at, "0123456789abcdef")), 32)):
        at = 0
        while at < len(text):
            value, end = match(at)
            if end - value > 4 * (kind == "access"):
                found += [(at, end, kind)] * (end - value >= least)
                at = end
            else:
                at += 1
    return found


def test_known_patterns_agree_with_a_plain_search():
    rng = random.Random(6)
    parts = ["password", "Secret", "TOKEN", "api_key", "ApiKey", "passwd", '"', "'", " ", "  ", ":", "=", ": ", " = ", "é", "\n", "AKIA", "Z9",
             "0a1b2c3d" * 4, "deadbeef", "x.y-z/", "abcdefgh", "ſ", "AKIA" + "Q" * 12]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert known_spans(text) == plain_known_spans(text), text


@pytest.mark.parametrize("letters", [string.ascii_letters, string.ascii_lowercase, string.ascii_letters + string.digits,
                                     string.ascii_lowercase + string.digits, "0123456789abcdef", string.digits])
def test_planted_strings_are_found_and_names_are_not(letters):
    # Every string planted here is made up, as are the names beside them.
    rng = random.Random(7)
    names = ["authorizationProviderConfiguration", "access_token_expiration_seconds", "CLIENT_SECRET_ENVIRONMENT_VARIABLE",
             "private-network-gateway-address", "org/example/security/AuthenticationManager", "user_session_token_validation_error"]
    planted, found, alarms = 0, 0, 0
    for _ in range(100):
        secret, name = "".join(rng.choices(letters, k=rng.choice([24, 32, 40]))), rng.choice(names)
        text = f"The private setting {name} is read first.\nThen send the header Authorization: Bearer {secret} with each request."
        spans = {text[a:b] for a, b, _ in known_spans(text) + novel_spans(text, known_spans(text))}
        planted, found, alarms = planted + 1, found + (secret in spans), alarms + len(spans - {secret})
    assert found >= 0.97 * planted and alarms == 0


def test_a_text_full_of_credentials():
    # Made-up tokens; every candidate lies beside thousands of spans that are known already.
    rng = random.Random(8)
    lines = [f"token = {rng.randbytes(20).hex()}" for _ in range(60_000)]
    text = "\n".join(lines)
    known = known_spans(text)
    assert len(known) == 2 * len(lines) and novel_spans(text, known) == []
