"""Spark operators: loading, validation, accrual, ordered settlement."""
