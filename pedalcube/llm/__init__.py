"""Preparation of text corpora for language-model training, as Spark jobs.

``pedalcube.llm.jobs`` holds one ready-made job per operator; the operators
themselves live in the modules beside it.  Documents are rows with the columns
``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; further columns do
no harm.
"""
