"""Runnable jobs.  Each takes ``(spark, data_dir)``, reads the stored tables
under ``data_dir`` and returns a DataFrame; jobs that must write tables or
run streams do so under a fresh folder in the session's work root (see
:mod:`churnlens.session`) and return the table they wrote."""
