import numpy as np
import pytest

from cardlens.llm import queries, secret_scan, trees

PASSAGES = ["the quick brown fox went over the lazy dog while everyone else was looking for something useful to do"] * 5


@pytest.fixture(scope="module")
def scanner():
    return secret_scan.train_scanner(PASSAGES, secret_scan.made_up_findings(PASSAGES, 2000))


def test_held_out_findings(scanner):
    findings = secret_scan.made_up_findings(PASSAGES, 1000, seed=77)
    scores = scanner.scores([f[:3] for f in findings])
    assert np.mean((scores >= 0.5) == np.array([f[3] for f in findings])) > 0.97


def test_secrets_are_masked_and_nothing_else(spark, scanner):
    # Made-up credentials.
    text = 'before token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff" and password=e1c093f22d3955eaac but somethingusefullooking stays'
    row = secret_scan.find_secrets(spark.createDataFrame([(text,)], "text string"), scanner).first()
    assert row["found"]["clean"] == 'before token = "[secret]" and password=[secret] but somethingusefullooking stays'


def test_short_and_quoted_credentials(scanner):
    """Made-up passwords are found with spaces, quotes and marks; ordinary words after the same names are not."""
    for text, secret in {
        'set password = "hunter27pass" now': "hunter27pass", "DB_PASSWORD='k9&mX!2qLz' was": "k9&mX!2qLz",
        "AWS_SECRET_ACCESS_KEY=wJa1rXUtn9EMIK7MDENGbPxRfiCYzzKEY8q2W4e6": "wJa1rXUtn9EMIK7MDENGbPxRfiCYzzKEY8q2W4e6",
        "the password: everything else is fine": None, "a token = something useful": None, "key: " + "x" * 7: None,
    }.items():
        (found,) = secret_scan.scan(scanner, [text])
        assert [text[start:end] for start, end, _ in found] == ([secret] if secret else []), text


def test_candidates_do_not_overlap():
    text = "token=" + "ab1" * 9 + ', secret: "' + "x9&" * 5 + '" ' + "Z" * 40 + " password = "
    spans = secret_scan.candidates(text)
    assert [text[a:b] for a, b in spans] == ["ab1" * 9, "x9&" * 5, "Z" * 40]


def test_odd_rows(odd_docs, no_docs, scanner):
    assert secret_scan.find_secrets(odd_docs, scanner).count() == odd_docs.count()
    assert secret_scan.find_secrets(no_docs, scanner).count() == 0


def test_boosting_and_forest_learn_an_interaction():
    rng = np.random.default_rng(3)
    x = rng.random((3000, 4))
    y = ((x[:, 0] > 0.5) & (x[:, 2] < 0.4)).astype(int)
    assert np.mean((trees.boosting_score(trees.train_boosting(x[:2000], y[:2000]), x[2000:]) > 0) == y[2000:]) > 0.97
    assert np.mean((trees.forest_score(trees.train_forest(x[:2000], y[:2000]), x[2000:]) > 0.5) == y[2000:]) > 0.95


def test_isotonic_is_the_best_rising_fit():
    scores, labels = np.array([1.0, 2, 3, 3, 4, 5]), np.array([0, 1, 0, 0, 1, 1])
    at, value = trees.isotonic(scores, labels)
    assert np.interp([1, 2, 3, 4, 5], at, value) == pytest.approx([0, 1 / 3, 1 / 3, 1, 1])
    assert (np.diff(value) >= 0).all()


def test_words_of_every_text_count_to_its_end(spark):
    """A word far into one of many texts is known, and the counts equal those of one pass over all texts."""
    texts = ["The cat sat on a mat"] * 400 + ["so it goes " * 400 + "Zyzzyva x1y2 caf\u00e9", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = secret_scan.word_counts(docs)
    transitions, pieces = secret_scan.statistics_of_words(words)
    want = secret_scan.language_statistics([f" {t} " for t in texts if t])
    assert pieces == want[1] and "zyzz" in pieces and "zyzz" in queries.scanner_for(docs).pieces
    letters = slice(ord("a"), ord("z") + 1)
    assert np.allclose(transitions[letters, letters] - transitions[letters, [32]], want[0][letters, letters] - want[0][letters, [32]], atol=0.8)


def test_invented_words_follow_rare_words_too(spark):
    """The letter z stands only in words that are rarer than 20,000 others."""
    name = lambda k: "".join("abcdefghij"[int(d)] for d in str(k))
    words = [(name(k), 2) for k in range(10_000, 31_000)] + [("z" + name(k), 1) for k in range(10_000, 13_000)]
    parts = secret_scan.word_parts(spark.createDataFrame(words, "word string, n long"))
    assert parts["   z"] == 3000 and sum(n for part, n in parts.items() if part.startswith("   ")) == 45_000
    invented = secret_scan.invented_text(parts, 5000).split()
    assert len(invented) == 5000 and 0.04 < np.mean(["z" in word for word in invented]) < 0.1
    assert secret_scan.invented_text({}) == ""
