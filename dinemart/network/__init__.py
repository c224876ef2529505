"""Graph analyses of diners and places: visit overlap, place transitions and dining circles."""
