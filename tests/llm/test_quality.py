import random
from collections import Counter

from platbook.llm import quality
from platbook.llm.queries import quality_verdicts
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, split_words


def reference_quality_metrics(text):
    text, words = text or "", split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + k
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for k in range(8)
            }
        ),
        "n_lines": len(lines),
        "n_bullet_lines": sum(
            split_words(line)[0][0] in quality.BULLETS for line in lines
        ),
        "n_ellipsis_lines": sum(
            split_words(line)[-1].endswith(("...", "…")) for line in lines
        ),
        "n_letters": sum(map(str.isalpha, text)),
        "n_capitals": sum(map(str.isupper, text)),
        "n_digits": sum(map(str.isdecimal, text)),
        "n_broken": text.count("\ufffd"),
        "n_letter_words": sum(any(map(str.isalpha, word)) for word in words),
        "top_word_count": max(Counter(words).values(), default=0),
        "n_stutters": sum(
            word == next_word for word, next_word in zip(words, words[1:])
        ),
    }


def test_metrics_match_python_reference(spark):
    rng = random.Random(2)
    fragments = [
        "a ",
        "a ",
        "a ",
        "Bé ",
        "\n",
        "\r\n",
        " ",
        "- ",
        "...",
        "…",
        "7",
        "#",
        "\ufffd",
        "🙂",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments[: rng.randint(3, 14)], k=size))
        for size in range(200)
    ]
    metrics = (
        quality.compute_quality_metrics(documents(spark, enumerate(texts)))
        .drop("failure_bits")
        .collect()
    )
    assert {row.doc_id: row.asDict() for row in metrics} == {
        doc_id: {"doc_id": doc_id, **reference_quality_metrics(text)}
        for doc_id, text in enumerate(texts)
    }


def test_policy_results_and_ablations_derive_from_failure_bits(spark):
    clean_text = generate_text(random.Random(3), 70)
    words = clean_text.split()
    texts = {
        "clean": clean_text,
        "at the limit": " ".join([*words[:68], *words[:12]]),
        "over the limit": " ".join([*words[:67], *words[:12]]),
        "short": " ".join(words[:19]),
        "loud": clean_text.upper(),
        "short and loud": " ".join(words[:19]).upper(),
        "refrain": f"chorus\n{clean_text}\nchorus",
    }
    metrics_df = quality.compute_quality_metrics(
        documents(spark, enumerate(texts.values()))
    ).cache()

    def get_failed_rules(policy):
        results = quality.apply_policy(metrics_df, policy).collect()
        assert all(
            row.kept == (not row.failed_rules) and row.policy == policy.label
            for row in results
        )
        return {
            list(texts)[row.doc_id]: row.failed_rules for row in results if not row.kept
        }

    base_failures = {
        "over the limit": ["repeated_passages"],
        "short": ["too_short"],
        "short and loud": ["too_short"],
    }
    standard_failures = base_failures | {
        "loud": ["shouting"],
        "short and loud": ["too_short", "shouting"],
    }
    assert get_failed_rules(quality.BASE_POLICY) == base_failures
    assert get_failed_rules(quality.STANDARD_POLICY) == standard_failures
    assert get_failed_rules(quality.STRICT_POLICY) == standard_failures | {
        "refrain": ["some_repeated_lines"]
    }
    ablations = {
        row.rule: tuple(row)[1:]
        for row in quality.compute_rule_ablations(
            metrics_df, quality.STANDARD_POLICY
        ).collect()
    }
    assert ablations["too_short"] == (True, 2, 1, 19)
    assert ablations["shouting"] == (True, 2, 1, 70)
    assert ablations["some_repeated_lines"] == (False, 1, 1, 72)
    assert ablations["too_long"] == (False, 0, 0, 0)


def test_handles_null_ids_duplicate_rows_invalid_utf8_and_empty_input(spark):
    metrics_df = quality.compute_quality_metrics(
        documents(spark, [(None, "a b"), (1, "a"), (1, "a")])
    )
    assert Counter((row.doc_id, row.n_words) for row in metrics_df.collect()) == {
        (None, 2): 1,
        (1, 1): 2,
    }
    # Deliberately invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 1L AS doc_id, cast(x'61ff' AS string) AS text")
    assert quality.compute_quality_metrics(invalid_utf8_df).first().n_broken == 1
    assert (
        quality.compute_rule_ablations(
            quality.compute_quality_metrics(documents(spark, [])), quality.BASE_POLICY
        ).count()
        == 0
    )


def test_verdicts_match_quality_labels(spark, large_data):
    labeled_df = quality_verdicts(spark, large_data).join(
        spark.read.parquet(f"{large_data}/labels.parquet"), "doc_id"
    )
    confusion_matrix = Counter(
        (row.quality, row.kept) for row in labeled_df.collect() if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.002 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.02 * confusion_matrix[0, False]
