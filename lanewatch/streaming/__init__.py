"""Structured Streaming jobs: cleaning the feed, lane thresholds and link verdicts as data
arrives, and continuous scoring of each lane's latest readings."""
