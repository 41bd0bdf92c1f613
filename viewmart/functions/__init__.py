"""Column expressions and the value objects used to configure them."""
