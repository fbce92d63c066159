"""Streaming jobs that update tables with exactly-once semantics across restarts.

Records reach the hospital's systems days or months late, and each patient's timestamps are shifted
by decades, so a watermark cannot distinguish late rows from current ones. These jobs use no
watermarks and never drop late data.
"""
