"""DataFrame-to-DataFrame transformations.

* Document generation: ``generation`` from specs and ``lookalike`` from an existing collection, built on ``sampling``.
* Document ingestion and delivery: ``documents``, ``stages``, ``payloads`` and ``arrow_records``, ``delivery`` with
  ``batch_tasks``, and ``signals``.
* Search: ``search`` for a single request; ``workload`` for many, built on ``keying``, ``matching``, ``hit_counting``,
  ``bit_counting``, ``ranking``, ``pruning`` and ``relevance``; ``request_generation``, ``related``, ``elevation``,
  ``term_index`` and ``currency``.
* Text and field analysis: ``analysis``, ``morphology`` and ``profiling``.
* Server logs: ``log_events``, ``query_mining``, and ``replay`` with ``phrases``.
* Test results: ``measurements``, ``latency``, ``request_rates``, ``sessions``, ``run_comparison`` and
  ``delivery_reports``.
* Hosts: ``monitoring``, ``clusters`` and ``instances``.
* Aggregates shared by batch and streaming jobs: ``partial_results`` and ``timer_sketches``.
"""
