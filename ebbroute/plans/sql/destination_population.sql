-- uses: classic_arrivals
SELECT destination, old_population, new_population FROM classic_arrivals
