"""mailyard: an email-outreach warehouse built as Spark DataFrame jobs.

Raw lead lists, mailbox status exports, send logs and inbox logs become a
dimensional warehouse with type 2 lead history, point-in-time and as-of joins,
late-arriving incremental reply loads, weekly funnels, reply rates, data checks,
rerun fingerprints and a reply-propensity model.
"""
