"""SQL interface to the warehouse for analysts: named views and parameterized statements."""
