"""End-to-end jobs.  Each public job takes ``(spark, tables_dir)``, reads the
tables it needs from ``tables_dir`` and returns its result DataFrame; jobs
that produce files write them under a fresh folder of the shared checkpoint
location (see ``polarity.session.work_dir``)."""
