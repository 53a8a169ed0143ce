"""Jobs that analyse a table directly, without training a model."""
