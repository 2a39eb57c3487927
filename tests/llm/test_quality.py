import math
import random
import string
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import regex
import xxhash
from pyspark.sql import functions as F

from nearlab.llm.label_model import LABELING_FUNCTIONS, LabelModel
from nearlab.llm.quality import QualityClassifier, drop_low_quality, score_quality
from nearlab.llm.text_signals import (
    _OVERLONG_WORD_PATTERN,
    _SYMBOL_PATTERN,
    _WORD_TRAIT_PATTERNS,
    _PLAIN_WORD_PATTERN,
    TextBatch,
)
from tests.compare import collect_sorted_rows, collect_distinct_values
from tests.llm.corpus import documents, generate_prose

# Synthetic prose in languages and scripts not covered by the sample corpus.
FOREIGN_PROSE = [
    "Вечером мы долго гуляли по старому городу и разговаривали о книгах, которые прочитали этим летом. Река была "
    "тихой, на набережной горели фонари, а из открытых окон доносилась музыка. Потом пошёл дождь, и нам пришлось "
    "спрятаться в маленьком кафе, где хозяйка угостила нас горячим чаем с вареньем.",
    "Illalla kävelimme pitkään vanhassa kaupungissa ja puhuimme kirjoista, jotka olimme lukeneet kesän aikana. Joki "
    "oli tyyni, rannalla paloivat lyhdyt, ja avoimista ikkunoista kuului musiikkia. Sitten alkoi sataa.",
    "傍晚我们在老城里走了很久，谈论这个夏天读过的书。河水很平静，岸边亮着路灯，敞开的窗户里传来音乐。"
    "后来下起了雨，我们只好躲进一家小咖啡馆，老板娘请我们喝了热茶。",
    "In the evening we walked through the old town and talked about the books that we had read in 2024. The river "
    "was quiet, lamps burned along the bank, and music came from open windows. Then it began to rain.",
]
UNSPACED_PROSE = [
    FOREIGN_PROSE[2],
    "夕方、私たちは古い町をゆっくり歩きながら、この夏に読んだ本について話しました。川は静かで、岸には明かりがともり、"
    "開いた窓から音楽が聞こえてきました。やがて雨が降り出したので、小さなカフェに入ってコーヒーを飲みました。",
    "ตอนเย็นเราเดินเล่นในเมืองเก่าและคุยกันเรื่องหนังสือที่ได้อ่านในฤดูร้อนนี้ แม่น้ำสงบและมีโคมไฟส่องสว่างอยู่ริมฝั่ง "
    "ต่อมาฝนเริ่มตกเราจึงเข้าไปหลบในร้านกาแฟเล็กๆ",
]


def noise(seed: int) -> str:
    """Generate random letters, random numbers, a hex blob or a single repeated letter, depending on the seed."""
    rng = random.Random(seed)
    variants = [
        " ".join(
            "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
            for _ in range(200)
        ),
        " ".join(str(rng.randrange(10**6)) for _ in range(200)),
        rng.randbytes(2000).hex(),
        "a" * (3000 + seed),
    ]
    return variants[seed % len(variants)]


def get_reject_votes(texts: list[str | None]) -> np.ndarray:
    batch = TextBatch(pa.array(texts))
    return np.column_stack(
        [labeling_fn.objects(batch) for labeling_fn in LABELING_FUNCTIONS]
    )


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting synthetic prose."""
    words = generate_prose(seed, 80).split()
    variants = [
        " ".join(f"{word.upper()}!!!" for word in words),
        " ".join(f"{word}@@" for word in words),
        " / ".join(word for word in words if len(word) > 4),
        " ".join(words[:5] * 30),
    ]
    return variants[seed % len(variants)]


def generate_reject_votes(
    n: int, accuracy_on_good: np.ndarray, accuracy_on_junk: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    is_good = rng.random(n) < 0.8
    return is_good, rng.random((n, len(accuracy_on_good))) < np.where(
        is_good[:, None], 1 - accuracy_on_good, accuracy_on_junk
    )


def test_em_recovers_true_accuracies():
    accuracy_on_good = np.tile([0.99, 0.95, 0.8, 0.999], 4)
    accuracy_on_junk = np.repeat([0.5, 0.45, 0.35, 0.25], 4)
    is_good, reject_votes = generate_reject_votes(
        100_000, accuracy_on_good, accuracy_on_junk
    )
    model = LabelModel.fit(*np.unique(reject_votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.8, abs=0.01)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_junk == pytest.approx(accuracy_on_junk, abs=0.02)
    vote_count_accuracy = max(
        np.mean((reject_votes.sum(axis=1) < n) == is_good) for n in range(16)
    )
    assert (
        np.mean((model.posterior(reject_votes) > 0.5) == is_good) > vote_count_accuracy
    )


def test_em_on_aggregated_counts_matches_row_level_reference():
    reject_votes = generate_reject_votes(
        300, np.array([0.99, 0.9, 0.95, 0.97]), np.array([0.9, 0.4, 0.3, 0.6])
    )[1]
    rows = reject_votes.tolist()

    def estimate_reject_rates(weights: list[float]) -> list[float]:
        return [
            (math.sumprod(weights, column) + 1) / (sum(weights) + 2)
            for column in zip(*rows)
        ]

    def likelihood(row: list[bool], reject_rates: list[float]) -> float:
        return math.prod(
            rate if rejected else 1 - rate for rejected, rate in zip(row, reject_rates)
        )

    posteriors = [float(sum(row) < 2) for row in rows]
    for _ in range(200):
        prior, good_rates = (sum(posteriors) + 1) / (
            len(rows) + 2
        ), estimate_reject_rates(posteriors)
        junk_rates = [
            min(rate, 0.5)
            for rate in estimate_reject_rates([1 - prob for prob in posteriors])
        ]
        junk_odds = [
            (1 - prior)
            * likelihood(row, junk_rates)
            / (prior * likelihood(row, good_rates))
            for row in rows
        ]
        posteriors = [
            1 / (1 + odds) if sum(row) >= 2 else 1.0
            for row, odds in zip(rows, junk_odds)
        ]
    model = LabelModel.fit(*np.unique(reject_votes, axis=0, return_counts=True))
    assert model.posterior(reject_votes) == pytest.approx(posteriors, abs=1e-6)
    assert [*(1 - model.accuracy_on_good), *model.accuracy_on_junk] == pytest.approx(
        good_rates + junk_rates, abs=1e-6
    )


def test_letter_signals_match_reference_counts():
    def coincidence_index(items: list) -> float:
        return max(sum(n * (n - 1) for n in Counter(items).values()), 1) / (
            len(items) * (len(items) - 1)
        )

    texts = [generate_prose(1, 80), junk(0), *map(noise, range(4))]
    signals = TextBatch(pa.array(["", *texts])).signals
    for i, text in enumerate(texts, 1):
        letters = [byte % 32 for byte in text.encode()]
        nonblank = [letter for letter in letters if letter]
        assert signals["top_letter"][i] == pytest.approx(
            max(Counter(nonblank).values()) / len(nonblank)
        )
        assert signals["even_letters"][i] == pytest.approx(
            1 / coincidence_index(nonblank) / len(set(nonblank))
        )
        bigrams = list(pairwise([0, *letters]))
        assert signals["free_letter_order"][i] == pytest.approx(
            coincidence_index(letters) ** 2 / coincidence_index(bigrams)
        )


def test_scores_match_reference_weighted_feature_sum(spark):
    weights = np.random.default_rng(0).normal(0, 0.2, 1001)
    symbol_pattern = r"""[^\pL\pM\pN.,:;?'’"“”()\-。，]"""
    trait_patterns = [
        r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
        r"^[^\pL\pN]+$",
        symbol_pattern * 2,
        r"\pN",
        r"[.!?]$",
    ]

    def reference_score(text: str) -> float:
        words = regex.sub(r"\p{Han}{1,2}[。，]*", r"\g<0> ", text).split()
        letters = [byte % 32 for byte in text.encode()]
        shapes = [
            sum(
                bool(regex.search(pattern, word)) << bit
                for bit, pattern in enumerate(trait_patterns)
            )
            for word in words
        ]
        bags = [
            words,
            [f"pair {32 * a + b}" for a, b in pairwise([0, *letters])],
            [f"shape {shape}" for shape in shapes],
        ]
        features = {
            name: math.sqrt(n / len(bag))
            for bag in bags
            for name, n in Counter(bag).items()
        }
        for name, (value,) in TextBatch(pa.array([text])).signals.items():
            features |= {
                f"{name} {i}": 0.5
                for i, level in enumerate(np.linspace(0.1, 0.9, 9))
                if value >= level**2
            }
        features |= {f"objection {i}": 1 for i in range(get_reject_votes([text]).sum())}
        # Case variants of a word are separate features but share the weight of the lowercase form.
        buckets = [
            xxhash.xxh3_64_intdigest(name.lower().encode()) % 1000 for name in features
        ]
        return 1 / (
            1
            + math.exp(-math.sumprod(weights[buckets], features.values()) - weights[-1])
        )

    rows = list(
        enumerate(
            [
                generate_prose(1, 300),
                "one",
                *FOREIGN_PROSE,
                *map(junk, range(4)),
                *map(noise, range(4)),
            ]
        )
    )
    scored = documents(spark, rows).select(
        "doc_id", QualityClassifier(LABELING_FUNCTIONS, None, weights).score()
    )
    assert dict(collect_sorted_rows(scored)) == pytest.approx(
        {doc_id: reference_score(text) for doc_id, text in rows}
    )


@pytest.mark.parametrize("seed", range(4))
def test_junk_and_noise_get_multiple_reject_votes_and_prose_gets_none(seed):
    junk_votes, noise_votes, *other_votes = get_reject_votes(
        [junk(seed), noise(seed), generate_prose(seed, 80), "", None]
    ).sum(axis=1)
    assert junk_votes >= 2 and noise_votes >= 3 and not any(other_votes)


@pytest.mark.parametrize("n_noisy", [4, 160])
def test_rejects_rare_and_frequent_noise_and_keeps_foreign_prose(
    spark, sample_dir, n_noisy
):
    extra_rows = [
        (-1 - i, text)
        for i, text in enumerate([*FOREIGN_PROSE, *map(noise, range(n_noisy))])
    ]
    docs, labels = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    combined_docs = docs.select("doc_id", "text").union(
        documents(spark, extra_rows).select("doc_id", "text")
    )
    predictions = dict(
        collect_sorted_rows(score_quality(combined_docs), "doc_id", "kept")
    )
    assert [text for doc_id, text in extra_rows if predictions[doc_id]] == FOREIGN_PROSE
    assert all(
        predictions[doc_id] == quality
        for doc_id, quality in collect_sorted_rows(labels, "doc_id", "quality")
    )


def test_classifier_generalizes_to_unseen_scripts_without_spaces(spark, sample_dir):
    classifier = QualityClassifier.fit(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    repetitive_texts = [text[:12] * 80 for text in UNSPACED_PROSE]
    docs = documents(spark, list(enumerate(UNSPACED_PROSE + repetitive_texts)))
    assert collect_distinct_values(
        docs.filter(classifier.score() >= 0.5), "text"
    ) == set(UNSPACED_PROSE)


def test_accuracy_on_held_out_documents(spark, sample_dir):
    docs, labels = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    classifier = QualityClassifier.fit(docs.join(labels, "doc_id", "left_anti"))
    is_correct = (classifier.score() >= 0.5) == (F.col("quality") == 1)
    evaluated = docs.join(labels, "doc_id").select(
        "quality", is_correct.cast("int").alias("right")
    )
    accuracy = dict(evaluated.groupBy("quality").agg(F.avg("right")).collect())
    assert accuracy[1] >= 0.99 and accuracy[0] >= 0.95


def test_training_on_bounded_sample_is_independent_of_partitioning(spark):
    docs = documents(
        spark, [(i, generate_prose(i, 60) if i % 5 else junk(i)) for i in range(400)]
    )
    model_a, model_b = (
        QualityClassifier.fit(docs.repartition(n), training_documents=150)
        for n in (1, 7)
    )
    assert np.array_equal(model_a.weights, model_b.weights)
    assert collect_distinct_values(docs.filter(model_a.score() < 0.5), "doc_id") == set(
        range(0, 400, 5)
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = documents(
        spark, [(i, generate_prose(i, 1 + i * i % 300)) for i in range(200)]
    )
    filtered = drop_low_quality(docs)
    assert filtered.columns == docs.columns and filtered.count() == 200


def test_handles_blank_duplicate_and_long_documents(spark):
    base_rows = [
        (100 + i, generate_prose(i, 60) if i % 5 else junk(i)) for i in range(100)
    ]
    prose_then_junk = f"{generate_prose(3, 500)} {junk(0) * 2000}"
    edge_cases = [
        (None, generate_prose(1, 60)),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, generate_prose(2, 200_000)),
        *[(5, prose_then_junk)] * 2,
    ]
    scored = collect_sorted_rows(
        score_quality(documents(spark, [*edge_cases, *base_rows]))
    )[: len(edge_cases)]
    assert [is_kept for _, _, is_kept in scored] == [
        True,
        False,
        False,
        False,
        True,
        False,
        False,
    ]
    assert [score for _, score, _ in scored[1:4]] == [0, 0, 0] and scored[-1] == scored[
        -2
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, " ")]])
def test_handles_empty_or_blank_training_data(spark, rows):
    assert collect_sorted_rows(score_quality(documents(spark, rows))) == [
        (1, 0.0, False)
    ] * len(rows)


def test_plain_word_fast_path_skips_no_pattern_matches():
    chars = [chr(code) for code in range(0x21, 0x180)]
    short_words = [
        a + b + suffix for a in chars for b in chars for suffix in ("", "z,")
    ]
    words = pa.array(short_words + ["a" * n for n in range(60)])
    plain_words = words.filter(pc.match_substring_regex(words, _PLAIN_WORD_PATTERN))
    assert len(plain_words) > 10_000
    for pattern in [
        *_WORD_TRAIT_PATTERNS.values(),
        _SYMBOL_PATTERN,
        _OVERLONG_WORD_PATTERN,
    ]:
        assert not pc.any(pc.match_substring_regex(plain_words, pattern)).as_py()


def test_repeated_phrases_signal_matches_duplicate_trigram_ratio():
    texts = [generate_prose(1, 3000), junk(3), "a b a b a b", "a a a a", "two words"]
    trigrams_per_text = [
        list(zip(words, words[1:], words[2:])) or [tuple(words)]
        for words in map(str.split, texts)
    ]
    expected = [
        1 - len(set(trigrams)) / len(trigrams) for trigrams in trigrams_per_text
    ]
    assert TextBatch(pa.array(texts)).signals["repeated_phrases"] == pytest.approx(
        expected
    )
