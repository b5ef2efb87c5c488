"""Test the Katz backoff model against an in-memory implementation of the textbook recursion."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from pointcount.llm import katz
from pointcount.llm.katz import KatzModel
from pointcount.runtime.scratch import Workspace
from tests.comparing import assert_rows
from tests.llm.corpora import documents, make_edge_case_corpus


def ngrams(text, order):
    tokens = ["start"] * (order - 1) + text.encode().lower().split() + ["end"]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.followers = defaultdict(Counter)
        self.discounts = {}
        for length in range(1, order + 1):
            counts = Counter(ngram for text in texts for ngram in ngrams(text, length))
            count_of_counts = Counter(counts.values())
            self.discounts[length] = katz.good_turing_discounts(
                [count_of_counts[c] for c in range(1, 7)]
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
        self.probability, self.backoff = cache(self._probability), cache(self._backoff)

    def _probability(self, context, token):
        counts = self.followers[context]
        if count := counts[token]:
            return (
                count - self.discounts[len(context) + 1][min(count, 6) - 1]
            ) / counts.total()
        return self.backoff(context) * (
            self.probability(context[1:], token) if context else 1
        )

    def _backoff(self, context):
        counts = self.followers[context]
        leftover_mass = 1 - sum(self.probability(context, token) for token in counts)
        return (
            leftover_mass / (1 - sum(self.probability(context[1:], t) for t in counts))
            if context
            else leftover_mass
        )


def generate_zipf_texts(rng, count, max_words=30):
    def generate_word():
        return f"{rng.choice('wWéÉ')}{int(rng.paretovariate(0.5))}" + rng.choice(
            "  \t\n\x0b"
        )

    return [
        "".join(generate_word() for _ in range(rng.randint(0, max_words)))
        for _ in range(count)
    ]


def test_good_turing_discounts_reserve_singleton_mass():
    count_of_counts = [1000, 300, 150, 90, 60, 40]
    discounts = katz.good_turing_discounts(count_of_counts)
    assert discounts[0] == pytest.approx(1 - (0.6 - 0.24) / (1 - 0.24))
    assert math.sumprod(discounts[:5], count_of_counts[:5]) == pytest.approx(1000)
    assert (
        katz.good_turing_discounts([3, 0, 0, 0, 0, 0])[:5]
        == [katz.FALLBACK_DISCOUNT] * 5
    )


def test_reference_probabilities_sum_to_one_for_every_context():
    model = ReferenceKatzModel(generate_zipf_texts(random.Random(1), 40), order=3)
    tokens = [*model.followers[()], "unknown"]
    for context in [*model.followers, ("never", "seen")]:
        assert sum(
            model.probability(context, token) for token in tokens
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_model(spark, tmp_path, order):
    rng = random.Random(order)
    train_df, train_texts = make_edge_case_corpus(
        spark, [*generate_zipf_texts(rng, 300), *["always this"] * 9]
    )
    long_text = " ".join(generate_zipf_texts(rng, 3000))
    eval_df, eval_texts = make_edge_case_corpus(
        spark, [train_texts[0], *generate_zipf_texts(rng, 50), "always new", long_text]
    )
    KatzModel.train(Workspace(spark, str(tmp_path)), train_df, order)
    actual = KatzModel.load(Workspace(spark, str(tmp_path))).score(
        eval_df, passes=min(order, 2)
    )

    model = ReferenceKatzModel(train_texts.values(), order)
    expected = []
    unigram_counts = model.followers[()]
    total = unigram_counts.total()
    for doc_id, text in eval_texts.items():
        score = sum(
            math.log10(model.probability(n[:-1], n[-1])) for n in ngrams(text, order)
        )
        token_counts = [unigram_counts[token] for (token,) in ngrams(text, 1)]
        unigram_score = sum(
            math.log10((c + 0.5) / (total + 0.5 * (len(unigram_counts) + 1)))
            for c in token_counts
        )
        perplexity = 10 ** (-score / len(token_counts))
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                unigram_score,
                score,
                total,
                perplexity,
            )
        )
    assert_rows(actual, expected)


def test_empty_training_set_treats_all_tokens_as_unknown(spark):
    actual = katz.score_documents(documents(spark, ["a b"]), documents(spark, []))
    assert_rows(actual, [(0, 3, 0, 0.0, 0.0, 0, 1.0)])
