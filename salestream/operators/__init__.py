"""DataFrame operators: parsing, cleaning, redelivery handling and sketches."""
