replace(upper({clean($1)}), ' ', '')
