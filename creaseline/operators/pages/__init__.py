"""Extract tables from captured web pages.

For listings and standings, only the latest capture is parsed. Match page captures can only be
validated from their markup, so they are parsed in the scan stage and only the results are
shuffled. In both cases, captures are deduplicated by URL before and after the shuffle.
"""
