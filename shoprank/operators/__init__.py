"""DataFrame-to-DataFrame steps: conforming logs, order lines, signals, scaling, scoring,
profiling and model fitting. Grain is always an argument (``product_id``, ``brand`` or
``category``), so one code path serves every grain."""
