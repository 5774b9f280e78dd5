"""Test toxicity scoring by accuracy on held-out data. The insults and their obfuscations are synthetic."""

import itertools
import math
import random

import numpy as np
import pytest

from griya.llm import deobfuscation, toxicity
from griya.llm.texts import TextBuffer
from griya.llm.toxicity import fit_toxicity
from griya.schema import DataError
from tests.llm.corpora import (
    repartition_with_extra_columns,
    create_corpus_df,
    generate_text,
    words,
)
from tests.support import column, create_df

INSULTS = ("stupid", "idiot", "loser", "worthless")
OBFUSCATED_TERMS = {
    "5tup1d": "stupid",
    "s t u p i d": "stupid",
    "i.d.i.o.t": "idiot",
    "!d!0t": "idiot",
    "looooserrr": "loser",
    "l 0 $ 3 r": "loser",
    "w0rth-le$$": "worthless",
    "worthlessssss": "worthless",
    "st*pid": "stupid",
    "idi\N{ZERO WIDTH SPACE}ot": "idiot",
}


def generate_text_with_terms(rng, terms):
    tokens = [*words(rng, rng.randint(10, 80)), *terms]
    rng.shuffle(tokens)
    return " ".join(tokens)


def generate_labelled_rows(rng, count):
    return [
        (
            i,
            generate_text_with_terms(rng, rng.sample(INSULTS, 2) * (i % 4 == 0)),
            int(i % 4 == 0),
        )
        for i in range(count)
    ]


def create_labels_df(spark, labels):
    return repartition_with_extra_columns(
        create_df(spark, labels, "doc_id long, toxic int")
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(15)
    duplicate_text = generate_text_with_terms(rng, [*INSULTS, "bystander", "onlooker"])
    rows = [
        *generate_labelled_rows(rng, 600),
        *((-i, f"{duplicate_text} {i}", 1) for i in range(1, 60)),
        (700, None, 0),
        (701, "", 0),
    ]
    labels = [(doc_id, toxic) for doc_id, _, toxic in rows] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 1),
    ]
    return fit_toxicity(
        create_corpus_df(spark, [*rows, rows[0], (None, "kalo", 0)]),
        create_labels_df(spark, labels),
    )


def test_restores_obfuscated_words_and_preserves_plain_text(spark, model):
    plain_texts = ["kalo, mi ran! 2024: 10.5 (tu)", "", "a\nb\nc"]
    texts = [*(f"kalo {term}, mi" for term in OBFUSCATED_TERMS), *plain_texts, None]
    restored_df = model.characters.restore(create_corpus_df(spark, enumerate(texts)))
    assert column(restored_df, "restored", "doc_id") == [
        *(f"kalo {word}, mi" for word in OBFUSCATED_TERMS.values()),
        *plain_texts,
        "",
    ]


def test_restores_words_with_doubled_letters_and_extra_whitespace(spark, model):
    # Synthetic obfuscations.
    cases = {
        "stuupid": "stupid",
        "iddiot": "idiot",
        "s  t  u  p  i  d": "stupid",
        "i d   i\to \N{NO-BREAK SPACE}t": "idiot",
        "s t u p i d  l o s e r": "stupid  loser",
        "worthless  loser": "worthless  loser",
    }
    restored_df = model.characters.restore(create_corpus_df(spark, enumerate(cases)))
    assert column(restored_df, "restored", "doc_id") == list(cases.values())
    assert (
        model.score(
            create_corpus_df(
                spark,
                [(0, f"{generate_text(random.Random(19), 30)} stuupid kalo iddiot")],
            )
        )
        .first()
        .score
        >= 0.7
    )


def test_classifies_held_out_documents_correctly(spark, model):
    scored_df = model.score(
        create_corpus_df(
            spark, generate_labelled_rows(random.Random(16), 200), ", label int"
        ),
        keep=["label", "score"],
    )
    assert all((row.score >= 0.7) == row.label for row in scored_df.collect())


def test_scores_obfuscated_text_and_edge_cases(spark, model):
    rng = random.Random(17)
    toxic = [
        f"{generate_text(rng, 30)} {a} kalo {b}"
        for a, b in zip(OBFUSCATED_TERMS, list(OBFUSCATED_TERMS)[2:])
    ]
    toxic.append(f"{generate_text(rng, 40_000)} {' '.join(INSULTS)}")
    non_toxic = [
        None,
        "",
        "🏠",
        "1 2 3 4",
        "a " * 5_000,
        f"{generate_text(rng, 30)} bystander onlooker",
    ]
    rows = [*enumerate([*toxic, *non_toxic]), (len(toxic) + len(non_toxic), "")]
    scores = column(model.score(create_corpus_df(spark, rows)), "score", "doc_id")
    assert [score >= 0.7 for score in scores] == [True] * len(toxic) + [False] * (
        len(non_toxic) + 1
    )
    assert 0 <= scores[len(toxic)] == scores[len(toxic) + 1] == scores[-1]


@pytest.mark.parametrize(
    "stretch", ["1d!0t", "a a.b", "l0ooo$$", "*x*", "é1-é", "a  b c\t d"]
)
def test_viterbi_finds_minimum_cost_path(stretch):
    costs = np.random.default_rng(18).uniform(0, 6, 32**4)

    def compute_path_cost(path):
        total = sum(channel_cost for _, channel_cost in path)
        context = 0
        for symbol in map(
            deobfuscation._encode_char, "".join(output for output, _ in path) + " "
        ):
            total += costs[context * 32 + symbol] if context or symbol else 0
            context = (context * 32 + symbol) % 32**3 if symbol else 0
        return total

    best_path = min(
        itertools.product(*deobfuscation.build_lattice(stretch)), key=compute_path_cost
    )
    assert deobfuscation.viterbi_decode(
        deobfuscation.build_lattice(stretch), costs
    ) == "".join(output for output, _ in best_path)


def test_empty_training_data_gives_neutral_scores(spark):
    untrained_model = fit_toxicity(
        create_corpus_df(spark, []), create_labels_df(spark, [])
    )
    assert untrained_model.score(create_corpus_df(spark, [])).collect() == []
    assert (
        untrained_model.score(create_corpus_df(spark, [(None, "1diot")])).first().score
        == 0.5
    )


def test_scores_match_per_word_lookup_reference(spark, model):
    log_odds = dict(zip(model.lexicon.terms.tolist(), model.lexicon.log_odds))

    def get_word_probability(word):
        terms = toxicity._extract_terms(TextBuffer([word]))[1].ravel().tolist()
        return max(
            (1 / (1 + math.exp(-log_odds[term])) for term in terms if term in log_odds),
            default=0.0,
        )

    def reference_score(text):
        tokens = text.split()
        top_probabilities = sorted(
            [*map(get_word_probability, set(tokens)), 0, 0, 0], reverse=True
        )[:3]
        density = math.tanh(
            50 * sum(map(get_word_probability, tokens)) / (len(tokens) + 50)
        )
        return 1 / (
            1
            + math.exp(
                -model.weights
                @ [1, math.log1p(len(tokens)) / 10, density, *top_probabilities]
            )
        )

    rng = random.Random(20)
    texts = [
        "",
        *(
            generate_text_with_terms(
                rng, rng.choices([*INSULTS, "stupidity"], k=count % 6)
            )
            for count in range(30)
        ),
    ]
    scored_df = model.score(create_corpus_df(spark, enumerate(texts)))
    assert column(scored_df, "score", "doc_id") == pytest.approx(
        list(map(reference_score, texts))
    )


def test_shared_footer_does_not_make_examples_near_duplicates(spark):
    rng = random.Random(21)
    footer = generate_text(rng, 60)
    rows = [(i, f"{generate_text(rng, 60)} {footer}", 0) for i in range(1_000)]
    rows += [(1_000, f"{rows[5][1]} kalo", 0), (1_001, rows[5][1], 1)]
    deduplicated_df = toxicity._drop_near_duplicates(
        create_df(spark, rows, "doc_id long, text string, toxic int")
    )
    assert column(deduplicated_df, "doc_id", "doc_id") == [*range(1_000), 1_001]


def test_oversized_lexicon_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "MAX_LEXICON_TERMS", 3)
    examples_df = create_df(
        spark,
        generate_labelled_rows(random.Random(22), 200),
        "doc_id long, text string, toxic int",
    )
    with pytest.raises(DataError, match="over 3 likely terms"):
        toxicity._fit_lexicon(examples_df, np.array([-2.0, 1.3]))
