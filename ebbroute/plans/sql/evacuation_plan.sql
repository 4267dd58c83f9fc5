-- uses: classic_legs
SELECT place, num_evacuees, destination FROM classic_legs
