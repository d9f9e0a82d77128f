"""Table builders and reports of the four data sets: listening service,
air sensors with the health survey, the film-rental store, and the
star-schema benchmark; plus store sales, reviews and ticket loads."""
