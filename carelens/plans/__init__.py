"""Named jobs and queries over the care and provider feeds.

Every public function here takes ``(spark, base)``, where ``base`` is the
folder holding the feed tables, and returns a lazy DataFrame.  Functions
ending in ``_job`` also write their tables below the session's shared
checkpoint folder and return what they wrote.
"""
