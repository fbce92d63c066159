"""Incremental loads that apply each upload to the stored tables. All operations are idempotent."""


def upload_label(upload_id: int) -> str:
    """Return the commit label that marks an upload as applied to a table."""
    return f"upload-{upload_id}"
