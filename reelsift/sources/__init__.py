"""Readers and writers: scrape files, topics of message envelopes and the review table."""
