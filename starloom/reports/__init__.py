"""Sales reports built on the normalized tables, covering exactly the lines loaded as facts."""
