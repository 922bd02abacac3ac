"""Schemas of the tables that only the jobs write: manifests, audit trails, reports and streaming state."""

from __future__ import annotations

from quotewright.sources.schemas import BARS, CLEAN_QUOTES, RAW_OPTIONS, to_ddl


def _fields_of_type(dtype: str, names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), dtype)


_SYMBOL_FIELD = {"symbol": "STRING"}
_BAR_KEY_FIELDS = {**_SYMBOL_FIELD, "date": "DATE"}
_SNAPSHOT_KEY_FIELDS = {"underlying": "STRING", "date": "DATE"}
_CONTRACT_TERM_FIELDS = {"expiry": "DATE", "cp": "STRING", "strike": "DOUBLE"}
_PULLED_AT_FIELD = {"pulled_at": "TIMESTAMP_NTZ"}
_MANIFEST_FIELDS = {"n_rows": "BIGINT", "cols": "ARRAY<STRING>"}

BAR_MANIFESTS = {
    **_SYMBOL_FIELD,
    **_MANIFEST_FIELDS,
    **_fields_of_type("DATE", "min_date max_date"),
}
SNAPSHOT_MANIFESTS = {**_SNAPSHOT_KEY_FIELDS, **_MANIFEST_FIELDS}
CLEAN_SNAPSHOT_MANIFESTS = {
    **SNAPSHOT_MANIFESTS,
    "n_with_moneyness": "BIGINT",
    "mean_moneyness": "DOUBLE",
}

INGESTED_QUOTES = {**RAW_OPTIONS, "response_id": "BIGINT", "position": "INT"}
CLEAN_OPTIONS = {**CLEAN_QUOTES, "ingest_seq": "BIGINT"}
RATES = {"date": "DATE", "rate": "DOUBLE", "rate_date": "DATE", "stale_days": "INT"}
BAR_HISTORY = {
    **BARS,
    **_fields_of_type("BIGINT", "pull_id n_pulls"),
    **_PULLED_AT_FIELD,
    **_fields_of_type("DOUBLE", "min_close max_close"),
}

FILE_AUDIT = {
    **_fields_of_type("STRING", "file status"),
    "n_rows": "BIGINT",
    "error": "STRING",
}
FAILED_PULLS = {
    "pull_id": "BIGINT",
    **_SYMBOL_FIELD,
    **_PULLED_AT_FIELD,
    "missing": "STRING",
}
SKIPPED_RESPONSES = {
    "response_id": "BIGINT",
    **_SNAPSHOT_KEY_FIELDS,
    **_PULLED_AT_FIELD,
    "reason": "STRING",
}
BAR_VALIDATION_RESULTS = {
    **_SYMBOL_FIELD,
    "status": "STRING",
    **_fields_of_type("DATE", "first_date last_date"),
    **_fields_of_type(
        "BIGINT",
        "raw_rows n_sessions duplicate_dates closed_day_rows incomplete_sessions",
    ),
    "error": "STRING",
}
ADJ_CLOSE_CHECKS = {
    **_SYMBOL_FIELD,
    "present": "BOOLEAN",
    **_fields_of_type("BIGINT", "n_compared n_mismatches"),
    "examples": "ARRAY<STRUCT<example_no: INT, date: DATE, close: DOUBLE, adj_close: DOUBLE, diff: DOUBLE>>",
}
QUARANTINE = {**RAW_OPTIONS, "reason": "STRING", "winner_seq": "BIGINT"}
QUOTE_CHANGES = {
    **_SNAPSHOT_KEY_FIELDS,
    **_CONTRACT_TERM_FIELDS,
    "change": "STRING",
    "ingest_seq": "BIGINT",
    **_fields_of_type("DOUBLE", "bid ask"),
    "open_interest": "BIGINT",
    **_fields_of_type("DOUBLE", "old_bid old_ask"),
    "old_open_interest": "BIGINT",
}

CLEANING_SUMMARY = {
    **_SNAPSHOT_KEY_FIELDS,
    "status": "STRING",
    **_fields_of_type(
        "BIGINT",
        "initial by_bid_le_zero by_ask_le_zero by_bid_gt_ask by_zero_vol_oi by_unknown_liquidity",
    ),
    **_fields_of_type("BIGINT", "kept before after deduped rows_out"),
}
SANITY_CHECKS = {
    "spot_continuity": {
        **_fields_of_type("BIGINT", "n_rows n_holes"),
        "holes_example": "ARRAY<STRUCT<date_after: DATE, gap_days: INT>>",
        "n_extreme_returns": "BIGINT",
        "extreme_examples": "ARRAY<STRUCT<date: DATE, ret: DOUBLE>>",
    },
    "options_counts": {
        "total_rows": "BIGINT",
        **_fields_of_type("MAP<STRING, BIGINT>", "by_expiry by_cp"),
    },
    "parity": {
        "checked": "BOOLEAN",
        "reason": "STRING",
        "n_flags": "BIGINT",
        "flags": "ARRAY<STRUCT<expiry: DATE, strike: DOUBLE, residual: DOUBLE>>",
    },
}
SANITY_SUMMARY = {
    **_SNAPSHOT_KEY_FIELDS,
    "run_ts": "TIMESTAMP_NTZ",
    "spot": "DOUBLE",
    **{check: f"STRUCT<{to_ddl(fields)}>" for check, fields in SANITY_CHECKS.items()},
    **_fields_of_type(
        "STRING",
        "underlying_error options_error spot_error spot_continuity_error options_counts_error",
    ),
    **_fields_of_type(
        "STRING",
        "parity_error moneyness_histogram_error missing_mid_heatmap_error open_interest_error",
    ),
}
HISTOGRAM = {
    **_SNAPSHOT_KEY_FIELDS,
    "bin": "INT",
    **_fields_of_type("DOUBLE", "bin_low bin_high"),
    "n_contracts": "BIGINT",
}
HEATMAP = {
    **_SNAPSHOT_KEY_FIELDS,
    "expiry": "DATE",
    **_fields_of_type("INT", "bucket expiry_rank"),
    "n_contracts": "BIGINT",
    "missing_share": "DOUBLE",
}
OPEN_INTEREST = {
    **_SNAPSHOT_KEY_FIELDS,
    "expiry": "DATE",
    "expiry_no": "INT",
    "open_interest": "BIGINT",
}
DAILY_RESEARCH = {
    **_BAR_KEY_FIELDS,
    **_fields_of_type("DOUBLE", "price vol_21 vol_63 ewma_vol"),
    "regime": "STRING",
    "equity_corr": "DOUBLE",
    "iv_date": "DATE",
    **_fields_of_type("DOUBLE", "iv_30 iv_spread"),
    "next_earnings": "DATE",
}
PROFILE_COUNTS = _fields_of_type(
    "BIGINT",
    "n_adj_mismatches n_extreme_returns n_clean_quotes n_pairs n_flags n_flagged_snapshots",
)
PROFILE_SUMMARY = {
    "profile": "STRING",
    **_fields_of_type(
        "DOUBLE", "max_daily_return parity_tolerance adj_close_tolerance"
    ),
    "keep_unknown_liquidity": "BOOLEAN",
    "n_symbols": "BIGINT",
    **PROFILE_COUNTS,
}
MODEL_SCORES = {
    "model": "STRING",
    "cutoff": "DATE",
    "n_rows": "BIGINT",
    **_fields_of_type("DOUBLE", "rmse bias auc"),
}

LATEST_QUOTES = {
    "underlying": "STRING",
    **_CONTRACT_TERM_FIELDS,
    **_fields_of_type("DATE", "date first_date"),
    **_fields_of_type("DOUBLE", "bid ask"),
    "open_interest": "BIGINT",
    "implied_vol": "DOUBLE",
    "ingest_seq": "BIGINT",
}
QUOTE_QUALITY = {
    "underlying": "STRING",
    "received_day": "DATE",
    "received_hour": "INT",
    **_fields_of_type("BIGINT", "n_rows n_no_price n_crossed n_usable n_late"),
    "alert": "BOOLEAN",
    "batch_id": "BIGINT",
}
PARITY_LEGS = {
    **_SNAPSHOT_KEY_FIELDS,
    **_CONTRACT_TERM_FIELDS,
    "mid": "DOUBLE",
    "received_at": "TIMESTAMP_NTZ",
    **_fields_of_type("BIGINT", "ingest_seq batch_id"),
}
PARITY_PROGRESS = {
    **_SNAPSHOT_KEY_FIELDS,
    **_fields_of_type("BIGINT", "first_batch last_batch judged_in"),
}
PARITY_ALERTS = {
    **_fields_of_type("BIGINT", "call_seq put_seq"),
    **_SNAPSHOT_KEY_FIELDS,
    "expiry": "DATE",
    **_fields_of_type("DOUBLE", "strike spot residual"),
    "batch_id": "BIGINT",
}
LATEST_PRICES = {**_BAR_KEY_FIELDS, "price": "DOUBLE"}
LATEST_PRICE_STATE = {**LATEST_PRICES, "ingest_seq": "BIGINT"}
RETURN_ALERTS = {
    **_BAR_KEY_FIELDS,
    "prev_date": "DATE",
    **_fields_of_type("DOUBLE", "prev_close close ret"),
}
EWMA_STATE = {
    **LATEST_PRICES,
    "n_returns": "BIGINT",
    **_fields_of_type("DOUBLE", "variance ewma_vol"),
}
CHECKED_QUOTES = {
    **_SNAPSHOT_KEY_FIELDS,
    **_CONTRACT_TERM_FIELDS,
    "mid": "DOUBLE",
    **_fields_of_type("BIGINT", "open_interest ingest_seq"),
}
SNAPSHOT_CHECKS = {
    **_SNAPSHOT_KEY_FIELDS,
    **_fields_of_type("BIGINT", "raw_rows total_rows"),
    **_fields_of_type("DOUBLE", "spot mean_moneyness"),
    **_fields_of_type("BIGINT", "n_pairs n_flags batch_id"),
}
