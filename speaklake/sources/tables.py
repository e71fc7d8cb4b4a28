"""Typed readers for the raw tables of the practice product.

Every table is read with an explicit schema so that no job depends on inference and column
pruning reaches the Parquet scan. Timestamps are UTC instants (`timestamp`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "users": (
        "user_id string, snapshot date, name string, email string, signup_vid string, level int, plan string, "
        "tier string, track string, target_level string, email_verified boolean, created_at timestamp, "
        "trial_ends_at timestamp, paid_until timestamp, sub_started_at timestamp, mp_status string, "
        "wants_subscription_at timestamp, signup_source string, signup_campaign string, signup_content string, "
        "promo_code string, is_admin boolean, reminder_2d_at timestamp, reminder_end_at timestamp"
    ),
    "attempts": (
        "attempt_id long, user_id string, created_at timestamp, level int, item_id string, engine string, "
        "main_score double, accuracy double, completeness double, confidence double, fluency double, "
        "duration_ms int, audio_ms int, word_count int, used_llm boolean, assisted boolean, raw string, dt date, "
        "extracted_at timestamp"
    ),
    "attempt_words": (
        "attempt_id long, seq int, position int, expected string, heard string, status string, score double, "
        "dt date, extracted_at timestamp"
    ),
    "review_items": (
        "user_id string, word string, interval_days int, next_due date, misses int, hits int, "
        "updated_at timestamp, snapshot date"
    ),
    "deleted_users": "user_id string, signup_vid string, deleted_at timestamp, snapshot date",
    "visits": (
        "pv string, vid string, sid string, created_at timestamp, updated_at timestamp, path string, "
        "ref_host string, utm_source string, utm_medium string, utm_campaign string, utm_content string, "
        "device string, inapp string, is_new boolean, dur_s int, max_scroll int, clicked_cta boolean, dt date, "
        "extracted_at timestamp"
    ),
    "beacons": (
        "received_at timestamp, user_agent string, pv string, vid string, sid string, path string, ref string, "
        "us string, um string, uc string, ut string, ia string, w int, nw int, dur int, sc int, cta int"
    ),
    "interview_sessions": (
        "id string, user_id string, created_at timestamp, finished_at timestamp, track string, status string, "
        "overall decimal(5,1), report string, llm_in_tokens int, llm_out_tokens int"
    ),
    "promo_codes": (
        "code string, trial_days int, max_uses int, used_count int, expires_at timestamp, active boolean, "
        "label string, audio_min int, max_sims int, created_at timestamp"
    ),
    "billing_events": (
        "provider_ref string, user_id string, method string, status string, amount decimal(10,2), tier string, "
        "event_at timestamp, received_at timestamp, next_payment_at timestamp"
    ),
    "repo_traffic": (
        "fetched_on string, repo string, day string, views string, uniques string, clones string, stars string, "
        "forks string"
    ),
    "questions": "question_id long, kind string, text string, terms array<string>",
    "answers": "attempt_id long, question_id long, transcript string, reply string",
    "sentences": "sentence_id long, text string",
    "resumes": "resume_id long, user_id string, uploaded_at timestamp, text string",
    "user_consents": "user_id string, kind string, version string, accepted_at timestamp",
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table below `root` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy access to the raw tables below one folder: `Tables(spark, root).attempts`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
