"""Tables and queries built from the operators: the play star, the keyed play tables and the arrivals star."""
