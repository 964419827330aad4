"""DataFrame operators: contract checks, codecs, deduplication, reports,
statistics and models over the message log and its readings."""
